-- Headcount and churn of the latest versions in long form, and whether each value is confirmed.
WITH long(company_id, period_month, metric, value, trailing_median, is_flagged) AS (
    SELECT company_id, period_month, 'headcount', headcount::DOUBLE, headcount_trailing_median, is_headcount_outlier
    FROM monthly_latest
    UNION ALL
    SELECT company_id, period_month, 'gross_churn_pct', gross_churn_pct, churn_trailing_median, is_churn_value_outlier
    FROM monthly_latest
)
SELECT *, EXISTS (SELECT 1 FROM kpi_value_confirmations said
                  WHERE said.company_id = long.company_id AND said.metric = long.metric
                    AND said.period_month = strftime(long.period_month, '%Y-%m') AND confirmed_value = value)
              AS is_confirmed
FROM long
