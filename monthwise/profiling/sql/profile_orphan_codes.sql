-- Submissions whose typed code is not in the master.
SELECT * FROM kpi_monthly ANTI JOIN companies USING (company_code) WHERE company_code IS NOT NULL
