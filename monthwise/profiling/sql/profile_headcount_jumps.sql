-- Headcount moves above 50% since the code's previous submitted month.
WITH kept AS (
    SELECT DISTINCT ON (company_code_clean, period_month) * FROM annotated_submissions
    ORDER BY source_extract_date DESC, revenue DESC, headcount DESC
), paired AS (
    SELECT *, lag(kept) OVER (PARTITION BY company_code_clean ORDER BY period_month) AS old FROM kept
)
SELECT company_code_clean, period_month, headcount, old.headcount AS prev_headcount,
       round(200 * (headcount::HUGEINT - old.headcount) // nullif(old.headcount, 0) / 2) / 100 AS headcount_pct,
       round(200 * (revenue::HUGEINT - old.revenue) // nullif(old.revenue, 0) / 2) / 100 AS revenue_pct
FROM paired WHERE 2 * abs(headcount::BIGINT - old.headcount) > abs(old.headcount::BIGINT)
