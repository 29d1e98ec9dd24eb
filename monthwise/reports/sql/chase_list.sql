-- Runs of consecutive unreported months.
WITH owed AS (
    SELECT *, period_month - to_months((row_number() OVER (PARTITION BY company_id ORDER BY period_month))::INT) AS run
    FROM company_kpi_monthly WHERE reporting_status IN ('missing', 'not_yet_reported')
), runs AS (
    SELECT company_id, fund, min(period_month) AS first_month, max(period_month) AS last_month,
           count(*) FILTER (reporting_status = 'missing') AS months_missing,
           count(*) FILTER (reporting_status = 'not_yet_reported') AS months_pending,
           greatest(max(as_of_date) - min(submission_due_date), 0)::INT AS days_overdue
    FROM owed GROUP BY company_id, fund, run
)
SELECT *,
       (SELECT arg_max(arr_gbp, period_month) FROM company_kpi_monthly fact
        WHERE fact.company_id = runs.company_id AND period_month < first_month AND arr_gbp IS NOT NULL)
           AS last_known_arr_gbp,
       NOT EXISTS (SELECT 1 FROM company_kpi_monthly fact
                   WHERE fact.company_id = runs.company_id AND period_month > last_month
                     AND source_extract_date IS NOT NULL) AS is_open
FROM runs
