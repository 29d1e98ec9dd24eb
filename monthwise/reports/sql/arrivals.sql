-- Every expected month with the day of its first submission.
SELECT *, (SELECT min(source_extract_date) FROM staged_submissions sent
           WHERE sent.company_id = owed.company_id AND sent.period_month = owed.period_month) AS first_received
FROM company_months owed
