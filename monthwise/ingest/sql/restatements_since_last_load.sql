-- Restatements in the newest extracts that changed a figure, and the first extract that held each.
WITH kpi_monthly AS (SELECT * FROM current_submissions), companies AS (SELECT * FROM current_companies),
versions AS (${versioned_submissions}),
first_seen AS (
    SELECT cells[1] AS code, cells[2] AS month, cells[9] AS day, min(extract_date) AS detected_in_load
    FROM loaded_records WHERE table_name = 'kpi_monthly' GROUP BY code, month, day
)
SELECT old.company_id, old.period_month, old.version_number, new.source_extract_date AS restated_at,
       new.revenue - old.revenue AS revenue_delta, new.arr - old.arr AS arr_delta,
       new.gross_churn_pct - old.gross_churn_pct AS churn_delta, new.headcount - old.headcount AS headcount_delta,
       detected_in_load, detected_in_load > DATE '2026-08-10' AS is_new
FROM versions old
JOIN versions new ON new.company_id = old.company_id AND new.period_month = old.period_month
                 AND new.version_number = old.version_number - 1
JOIN first_seen ON code = new.raw_company_code AND month = strftime(new.period_month, '%Y-%m')
               AND day = new.source_extract_date::VARCHAR
WHERE (old.revenue, old.arr, old.gross_churn_pct, old.headcount)
      IS DISTINCT FROM (new.revenue, new.arr, new.gross_churn_pct, new.headcount)
