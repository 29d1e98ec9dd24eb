-- The master with clean codes and currencies, and its lifecycle months.
SELECT company_id, upper(trim(company_code, ' ' || chr(160))) AS company_code,
       company_name, fund, sector, hq_country,
       upper(trim(reporting_currency, ' ' || chr(160))) AS reporting_currency,
       investment_date, date_trunc('month', investment_date)::DATE AS investment_month,
       status, exit_date, date_trunc('month', exit_date)::DATE AS exit_month
FROM companies
