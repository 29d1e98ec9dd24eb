-- The number of violations of each check on the staged models.
WITH counted(model, check_name, violations) AS (
    SELECT 'staged_companies', 'id_unique', count(company_id)
    FROM (SELECT company_id FROM staged_companies GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'staged_companies', 'id_not_null', count(*) - count(company_id) FROM staged_companies
    UNION ALL SELECT 'staged_companies', 'code_unique', count(company_code)
    FROM (SELECT company_code FROM staged_companies GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'staged_companies', 'code_not_null', count(*) - count(company_code) FROM staged_companies
    UNION ALL SELECT 'staged_companies', 'status_accepted', count(*)
    FROM staged_companies WHERE status NOT IN ('Active', 'Exited')
    UNION ALL SELECT 'staged_fx_rates', 'key_unique', count(*)
    FROM (SELECT 1 FROM staged_fx_rates GROUP BY rate_month, from_ccy HAVING count(*) > 1)
    UNION ALL SELECT 'staged_fx_rates', 'rate_not_null', count(*) - count(rate) FROM staged_fx_rates
    UNION ALL SELECT 'staged_fx_rates', 'to_ccy_accepted', count(*) FROM staged_fx_rates WHERE to_ccy <> 'GBP'
    UNION ALL SELECT 'staged_fx_rates', 'rate_moves', count(*) FROM check_rate_moves
    UNION ALL SELECT 'staged_submissions', 'key_unique', count(*)
    FROM (SELECT 1 FROM staged_submissions GROUP BY company_id, period_month, source_extract_date HAVING count(*) > 1)
    UNION ALL SELECT 'staged_submissions', 'id_not_null', count(*) - count(company_id) FROM staged_submissions
    UNION ALL SELECT 'staged_submissions', 'id_known', count(company_id)
    FROM staged_submissions ANTI JOIN companies USING (company_id)
    UNION ALL SELECT 'staged_submissions', 'currency_accepted', count(*)
    FROM staged_submissions WHERE currency NOT IN ('GBP', 'EUR', 'USD', 'SEK')
    UNION ALL SELECT 'staged_submissions', 'code_format', count(*) FROM check_code_format
)
SELECT model, check_name, if(check_name = 'code_format', 'warn', 'error') AS severity, violations,
       violations = 0 AS passed
FROM counted
