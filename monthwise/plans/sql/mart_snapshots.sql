-- The roll-up as of three reporting days, each from the submissions received by then.
WITH july AS (
    WITH reporting_day AS (SELECT DATE '2026-07-10' AS day),
         kpi_monthly AS (SELECT * FROM kpi_monthly WHERE source_extract_date <= DATE '2026-07-10')
    SELECT DATE '2026-07-10' AS as_of_date, * FROM (${portfolio_kpi_monthly})
), august AS (
    WITH reporting_day AS (SELECT DATE '2026-08-10' AS day),
         kpi_monthly AS (SELECT * FROM kpi_monthly WHERE source_extract_date <= DATE '2026-08-10')
    SELECT DATE '2026-08-10', * FROM (${portfolio_kpi_monthly})
), september AS (
    WITH kpi_monthly AS (SELECT * FROM kpi_monthly WHERE source_extract_date <= DATE '2026-09-10')
    SELECT DATE '2026-09-10', * FROM (${portfolio_kpi_monthly})
)
SELECT * FROM july UNION ALL SELECT * FROM august UNION ALL SELECT * FROM september
