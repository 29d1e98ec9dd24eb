-- The latest figures of every resubmitted month against its first.
SELECT company_id, period_month,
       revenue IS DISTINCT FROM original_revenue AS is_revenue_restated,
       arr IS DISTINCT FROM original_arr AS is_arr_restated,
       gross_churn_pct IS DISTINCT FROM original_gross_churn_pct AS is_gross_churn_restated,
       headcount IS DISTINCT FROM original_headcount AS is_headcount_restated,
       true IN (is_revenue_restated, is_arr_restated, is_gross_churn_restated, is_headcount_restated) AS is_restated,
       original_extract_date, original_revenue AS original_revenue_local, original_arr AS original_arr_local,
       original_gross_churn_pct, original_headcount,
       revenue - original_revenue AS revenue_restatement_delta_local,
       arr - original_arr AS arr_restatement_delta_local,
       gross_churn_pct - original_gross_churn_pct AS gross_churn_restatement_delta_pp,
       headcount - original_headcount AS headcount_restatement_delta
FROM versioned_submissions
WHERE is_latest AND version_count > 1
