-- The roll-up over the newest extracts, as of the newest extract date, and the verdict of the checks.
WITH kpi_monthly AS (SELECT * FROM current_submissions), companies AS (SELECT * FROM current_companies),
     fx_rates_monthly AS (SELECT * FROM current_rates),
     reporting_day AS (SELECT max(extract_date) AS day FROM loaded_files)
SELECT *, (SELECT day FROM reporting_day) AS as_of_date,
       (SELECT bool_and(published) FROM (${monthly_build})) AS published
FROM (${portfolio_kpi_monthly})
