-- Every expected month against the 12th working day after it.
WITH working AS (
    SELECT day::DATE AS day FROM range(DATE '2024-09-01', DATE '2035-01-01', INTERVAL 1 DAY) days(day)
    WHERE isodow(day) <= 5 AND day NOT IN (SELECT holiday_date FROM finance_holidays)
), deadlines AS (
    SELECT period_month, list(day ORDER BY day)[12] AS due
    FROM reporting_months JOIN working ON day > last_day(period_month) GROUP BY period_month
)
SELECT company_id, period_month, due AS submission_due_date, first_received,
       CASE WHEN first_received <= due THEN 'on_time' WHEN first_received > due THEN 'late'
            WHEN is_exit_month THEN 'not_expected' WHEN as_of_date > due THEN 'missing'
            ELSE 'not_yet_reported' END AS timeliness,
       if(first_received > due, (SELECT count(*) FROM working WHERE day > due AND day <= first_received), NULL)::INT
           AS working_days_late
FROM arrivals JOIN deadlines USING (period_month)
