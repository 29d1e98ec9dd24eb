-- Versions of a resubmitted month against the version before. Whole-number division makes the rounding exact.
WITH steps AS (
    SELECT *, lag(revenue) OVER versions AS old_revenue, lag(arr) OVER versions AS old_arr,
           count(*) OVER (PARTITION BY company_code, period_month) AS siblings
    FROM (SELECT DISTINCT * EXCLUDE (period_end_date, currency) FROM kpi_monthly)
    WINDOW versions AS (PARTITION BY company_code, period_month
                        ORDER BY source_extract_date, revenue NULLS FIRST, arr NULLS FIRST,
                                 gross_churn_pct NULLS FIRST, headcount NULLS FIRST)
)
SELECT company_code, period_month, source_extract_date,
       revenue, revenue - old_revenue AS revenue_delta,
       round(20000::HUGEINT * revenue_delta // nullif(old_revenue, 0) / 2) / 10000 AS revenue_pct,
       arr, arr - old_arr AS arr_delta,
       round(20000::HUGEINT * arr_delta // nullif(old_arr, 0) / 2) / 10000 AS arr_pct
FROM steps WHERE siblings > 1
