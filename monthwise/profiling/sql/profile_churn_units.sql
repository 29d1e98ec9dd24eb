-- Upper-cased codes whose median churn is below 0.1.
SELECT code AS company_code, list_min(churns) AS min_churn, list_median(churns) AS median_churn,
       list_max(churns) AS max_churn, len(churns) AS n_rows
FROM (SELECT upper(company_code) AS code, list(gross_churn_pct) AS churns FROM kpi_monthly GROUP BY code)
WHERE median_churn < 0.1
