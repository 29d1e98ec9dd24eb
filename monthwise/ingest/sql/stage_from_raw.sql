-- Staging with the newest extracts in place of the input tables.
WITH kpi_monthly AS (SELECT * FROM current_submissions), companies AS (SELECT * FROM current_companies)
SELECT * FROM (${staged_submissions})
