-- One status for every expected month.
SELECT company_id, period_month, fund, submission_due_date, source_extract_date,
       CASE WHEN source_extract_date IS NULL AND is_exit_month THEN 'not_expected'
            WHEN source_extract_date IS NULL THEN if(submission_due_date < as_of_date, 'missing', 'not_yet_reported')
            WHEN is_period_under_query THEN 'reported_under_query'
            ELSE if(fx_rate IS NULL, 'reported_not_convertible', 'reported') END AS reporting_status
FROM company_months
JOIN companies USING (company_id)
LEFT JOIN monthly_latest USING (company_id, period_month)
