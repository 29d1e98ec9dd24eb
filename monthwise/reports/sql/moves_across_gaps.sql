-- The latest version after each gap against the one before it.
WITH latest AS (SELECT * FROM versioned_submissions WHERE is_latest)
SELECT after.company_id, after.period_month, before.period_month AS previous_month,
       (date_diff('month', before.period_month, after.period_month) - 1)::INT AS gap_months,
       if(after.currency = before.currency, after.revenue / nullif(before.revenue, 0), NULL) AS revenue_ratio,
       if(after.currency = before.currency, after.arr / nullif(before.arr, 0), NULL) AS arr_ratio,
       after.headcount / nullif(before.headcount, 0) AS headcount_ratio
FROM latest after
ASOF JOIN latest before ON after.company_id = before.company_id AND after.period_month > before.period_month
WHERE gap_months > 0
