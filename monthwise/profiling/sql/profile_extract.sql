-- The number of findings of each profile.
SELECT 'profile_rate_jumps' AS profile, count(*) AS findings FROM profile_rate_jumps
UNION ALL SELECT 'profile_rate_gaps', count(*) FROM profile_rate_gaps
UNION ALL SELECT 'profile_unconvertible', count(*) FROM profile_unconvertible
UNION ALL SELECT 'profile_orphan_codes', count(*) FROM profile_orphan_codes
UNION ALL SELECT 'profile_duplicates', count(*) FROM profile_duplicates
UNION ALL SELECT 'profile_restatements', count(*) FROM profile_restatements
UNION ALL SELECT 'profile_churn_units', count(*) FROM profile_churn_units
UNION ALL SELECT 'profile_revenue_arr_ratio', count(*) FROM profile_revenue_arr_ratio
UNION ALL SELECT 'profile_headcount_jumps', count(*) FROM profile_headcount_jumps
UNION ALL SELECT 'profile_missing_months', count(*) FROM profile_missing_months
UNION ALL SELECT 'profile_currency', count(*) FROM profile_currency
UNION ALL SELECT 'profile_period_end', count(*) FROM profile_period_end
UNION ALL SELECT 'profile_submission_lag', count(*) FROM profile_submission_lag
UNION ALL SELECT 'profile_out_of_lifecycle', count(*) FROM profile_out_of_lifecycle
