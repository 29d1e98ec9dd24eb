-- Submissions for months before the investment month or after the exit month.
SELECT sent.company_code, period_month, investment_date, exit_date
FROM annotated_submissions sent JOIN companies ON companies.company_code = folded_code
WHERE date_diff('month', month_start, investment_date) > 0 OR date_diff('month', exit_date, month_start) > 0
