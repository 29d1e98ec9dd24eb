-- The months from the start of history to the last one complete on the reporting day.
SELECT unnest(range(DATE '2024-09-01', date_trunc('month', day), INTERVAL 1 MONTH))::DATE AS period_month,
       day AS as_of_date
FROM reporting_day
