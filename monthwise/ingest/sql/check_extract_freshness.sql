-- Whether each feed's submissions file for each month came by day 12.
WITH dated AS (
    SELECT *, (date_trunc('month', extract_date) - INTERVAL 1 MONTH)::DATE AS month, delivered_at::DATE AS day
    FROM extract_files JOIN validate_extract_files USING (file_name, table_name)
), owed AS (
    SELECT DISTINCT feed_id,
           unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM dated))::DATE AS period_month
    FROM dated WHERE table_name = 'kpi_monthly'
), met AS (
    SELECT *, last_day(period_month) + 12 AS due_date,
           (SELECT min(day) FROM dated WHERE dated.feed_id = owed.feed_id AND month = period_month
                                         AND table_name = 'kpi_monthly' AND row_count > 0) AS delivered_on
    FROM owed
)
SELECT *, CASE WHEN delivered_on <= due_date THEN 'on_time' WHEN delivered_on > due_date THEN 'late'
               WHEN (SELECT max(day) FROM dated) > due_date THEN 'overdue' ELSE 'pending' END AS status
FROM met
