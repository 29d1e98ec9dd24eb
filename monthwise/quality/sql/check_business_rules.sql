-- How many rows break each row-level rule, per subject and month.
WITH offences(rule, severity, subject, period_month) AS (
    SELECT 'rate_not_positive', 'error', from_ccy, rate_month FROM staged_fx_rates WHERE rate <= 0
    UNION ALL SELECT 'exit_status_mismatch', 'error', company_id, NULL
    FROM companies WHERE (status IS NOT DISTINCT FROM 'Exited') <> (exit_date IS NOT NULL)
    UNION ALL SELECT 'negative_metric', 'warn', company_id, period_month
    FROM versioned_submissions WHERE revenue < 0 OR arr < 0 OR gross_churn_pct < 0 OR headcount < 0
    UNION ALL SELECT 'period_inconsistent', 'warn', company_id, period_month
    FROM versioned_submissions WHERE is_period_end_derived OR is_period_under_query
    UNION ALL SELECT 'currency_differs', 'warn', company_id, period_month
    FROM versioned_submissions JOIN staged_companies USING (company_id) WHERE currency <> reporting_currency
    UNION ALL SELECT 'rate_missing', 'warn', company_id, period_month FROM monthly_latest WHERE fx_rate IS NULL
)
SELECT *, count(*) AS violations FROM offences GROUP BY rule, severity, subject, period_month
