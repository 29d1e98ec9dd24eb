-- Submissions received fewer than 6 or more than 10 days after month end.
SELECT company_code, period_month, source_extract_date,
       date_diff('day', month_end, source_extract_date)::INT AS days_after_month_end
FROM annotated_submissions WHERE days_after_month_end < 6 OR days_after_month_end > 10
