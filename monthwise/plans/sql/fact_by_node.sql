-- Every fact row twice: under the portfolio and under its fund.
SELECT *, 'portfolio' AS node_type, 'Portfolio' AS node_name FROM company_kpi_monthly
UNION ALL
SELECT *, 'fund', ifnull(fund, 'Portfolio') FROM company_kpi_monthly
