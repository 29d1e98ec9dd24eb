-- Every company with its place in the hierarchy.
SELECT company_id, company_code, company_name, 'Portfolio' AS portfolio_name,
       ifnull(fund, 'Portfolio') AS fund_node_name, sector, hq_country, reporting_currency,
       status AS company_status, investment_date, exit_date
FROM staged_companies
