-- Staged rows without a company in the master, by code and id.
SELECT company_code, company_id, if(company_id IS NULL, 'unmapped_code', 'unknown_company') AS problem,
       count(*) AS row_count, count(DISTINCT period_month) AS months,
       min(period_month) AS first_month, max(period_month) AS last_month
FROM staged_submissions ANTI JOIN companies USING (company_id)
GROUP BY company_code, company_id
