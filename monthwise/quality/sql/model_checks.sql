-- The number of violations of each check on the intermediate tables and marts.
WITH counted(model, check_name, severity, violations) AS (
    SELECT 'versioned_submissions', 'latest_unique', 'error', count(*)
    FROM (SELECT 1 FROM versioned_submissions WHERE is_latest GROUP BY company_id, period_month HAVING count(*) > 1)
    UNION ALL SELECT 'versioned_submissions', 'currency_not_null', 'warn', count(*) - count(currency)
    FROM versioned_submissions
    UNION ALL SELECT 'company_months', 'key_unique', 'error', count(*)
    FROM (SELECT 1 FROM company_months GROUP BY company_id, period_month HAVING count(*) > 1)
    UNION ALL SELECT 'monthly_latest', 'no_headcount_outlier', 'warn', count(*)
    FROM monthly_latest WHERE is_headcount_outlier
    UNION ALL SELECT 'monthly_latest', 'no_churn_outlier', 'warn', count(*)
    FROM monthly_latest WHERE is_churn_value_outlier
    UNION ALL SELECT 'company_kpi_monthly', 'key_unique', 'error', count(*)
    FROM (SELECT 1 FROM company_kpi_monthly GROUP BY company_id, period_month HAVING count(*) > 1)
    UNION ALL SELECT 'company_kpi_monthly', 'status_not_null', 'error', count(*) - count(reporting_status)
    FROM company_kpi_monthly
    UNION ALL SELECT 'company_kpi_monthly', 'status_accepted', 'error', count(*)
    FROM company_kpi_monthly
    WHERE reporting_status NOT IN ('reported_under_query', 'reported_not_convertible', 'reported',
                                   'not_expected', 'not_yet_reported', 'missing')
    UNION ALL SELECT 'company_kpi_monthly', 'no_missing_months', 'warn', count(*)
    FROM company_kpi_monthly WHERE reporting_status = 'missing'
    UNION ALL SELECT 'company_kpi_monthly', 'covers_spine', 'error', count(*)
    FROM company_months ANTI JOIN company_kpi_monthly USING (company_id, period_month)
    UNION ALL SELECT 'company_kpi_monthly', 'values_match_status', 'error', count(*) FROM check_values_match_status
    UNION ALL SELECT 'portfolio_kpi_monthly', 'key_unique', 'error', count(*)
    FROM (SELECT 1 FROM portfolio_kpi_monthly GROUP BY period_month, node_name HAVING count(*) > 1)
    UNION ALL SELECT 'portfolio_kpi_monthly', 'funds_reconcile', 'error', count(*)
    FROM (SELECT 1 FROM portfolio_kpi_monthly GROUP BY period_month
          HAVING abs(fsum(if(node_type = 'fund', arr_gbp, -arr_gbp))) > 0.01)
)
SELECT *, violations = 0 AS passed FROM counted
