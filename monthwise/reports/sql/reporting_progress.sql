-- Companies expected and received by each day after month end.
SELECT period_month, day::INT AS days_after_month_end,
       count(*) FILTER (first_received IS NOT NULL OR NOT is_exit_month) AS companies_expected,
       count(*) FILTER (first_received - period_end_date <= day) AS companies_received,
       companies_received / nullif(companies_expected, 0) AS share_received
FROM (SELECT *, unnest(range(32)) AS day FROM arrivals)
GROUP BY period_month, day
