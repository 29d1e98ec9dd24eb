-- Each version beside the one numbered one lower.
SELECT old.company_id, old.period_month, old.version_number,
       old.source_extract_date AS submitted_at, new.source_extract_date AS restated_at,
       old.revenue AS old_revenue, new.revenue AS new_revenue, new_revenue - old_revenue AS revenue_delta,
       revenue_delta / nullif(old_revenue, 0) AS revenue_pct,
       old.arr AS old_arr, new.arr AS new_arr, new_arr - old_arr AS arr_delta,
       arr_delta / nullif(old_arr, 0) AS arr_pct,
       old.gross_churn_pct AS old_churn, new.gross_churn_pct AS new_churn, new_churn - old_churn AS churn_delta,
       churn_delta / nullif(old_churn, 0) AS churn_pct,
       old.headcount AS old_headcount, new.headcount AS new_headcount,
       new_headcount - old_headcount AS headcount_delta, headcount_delta / nullif(old_headcount, 0) AS headcount_pct
FROM versioned_submissions old
JOIN versioned_submissions new
  ON new.company_id = old.company_id AND new.period_month = old.period_month
 AND new.version_number = old.version_number - 1
