-- Each model's size and failed checks, and whether the build may be published.
WITH sizes(model, row_count) AS (
    SELECT 'staged_companies', count(*) FROM staged_companies
    UNION ALL SELECT 'staged_fx_rates', count(*) FROM staged_fx_rates
    UNION ALL SELECT 'staged_submissions', count(*) FROM staged_submissions
    UNION ALL SELECT 'versioned_submissions', count(*) FROM versioned_submissions
    UNION ALL SELECT 'company_months', count(*) FROM company_months
    UNION ALL SELECT 'monthly_latest', count(*) FROM monthly_latest
    UNION ALL SELECT 'company_kpi_monthly', count(*) FROM company_kpi_monthly
    UNION ALL SELECT 'portfolio_kpi_monthly', count(*) FROM portfolio_kpi_monthly
), failures AS (
    SELECT model, count(*) FILTER (NOT passed AND severity = 'error') AS errors,
           count(*) FILTER (NOT passed AND severity = 'warn') AS warnings
    FROM (SELECT * FROM staging_checks UNION ALL SELECT * FROM model_checks) GROUP BY model
)
SELECT model, row_count, errors, warnings, max(errors) OVER () = 0 AS published
FROM sizes JOIN failures USING (model)
