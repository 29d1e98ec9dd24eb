-- Submissions whose end date is not their month's last day.
SELECT company_code, period_month, period_end_date, month_end AS expected_end_date
FROM annotated_submissions WHERE period_end_date <> month_end
