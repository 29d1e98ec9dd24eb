-- Each distinct figure correction, its outcome, and the values it stands between.
SELECT entry.* EXCLUDE (best), ifnull(latest.version_count, 0) AS versions,
       CASE WHEN corrected_value IS NULL OR metric NOT IN ('revenue', 'arr', 'gross_churn_pct', 'headcount')
                THEN 'ignored'
            WHEN versions = 0 THEN 'unmatched'
            WHEN corrected_value < best THEN 'outranked'
            ELSE 'applied' END AS outcome,
       CASE if(outcome = 'ignored', NULL, metric)
            WHEN 'revenue' THEN raw_revenue WHEN 'arr' THEN raw_arr
            WHEN 'gross_churn_pct' THEN raw_gross_churn_pct WHEN 'headcount' THEN raw_headcount END AS submitted_value,
       CASE if(outcome = 'ignored', NULL, metric)
            WHEN 'revenue' THEN revenue WHEN 'arr' THEN arr
            WHEN 'gross_churn_pct' THEN gross_churn_pct WHEN 'headcount' THEN headcount END AS published_value
FROM (SELECT DISTINCT *, max(corrected_value) OVER (PARTITION BY company_id, period_month, metric) AS best
      FROM kpi_overrides) entry
LEFT JOIN (SELECT * FROM versioned_submissions WHERE is_latest) latest
       ON latest.company_id = entry.company_id AND strftime(latest.period_month, '%Y-%m') = entry.period_month
