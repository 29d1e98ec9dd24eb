-- Expected months, of companies with an investment date, in which their code sent nothing.
SELECT company_code, status, exit_date, month AS period_month
FROM (SELECT *, strftime(period_month, '%Y-%m') AS month FROM companies JOIN company_months USING (company_id)) owed
ANTI JOIN annotated_submissions sent ON sent.company_code_clean = owed.company_code AND sent.period_month = owed.month
WHERE investment_date IS NOT NULL
