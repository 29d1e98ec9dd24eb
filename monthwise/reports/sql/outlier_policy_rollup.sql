-- The figures that doubtful values enter, under each of the three policies.
WITH doubts AS (
    SELECT company_id, period_month, list(metric) AS metrics
    FROM outlier_review_queue WHERE NOT is_confirmed GROUP BY company_id, period_month
), treated AS (
    SELECT *, (list_contains(metrics, 'headcount') AND headcount IS NOT NULL) IS TRUE AS odd_heads,
           (list_contains(metrics, 'gross_churn_pct') AND gross_churn_pct IS NOT NULL) IS TRUE AS odd_churn,
           if(odd_heads AND policy <> 'include' OR NOT is_headcount_included, NULL, headcount) AS heads,
           if(odd_heads AND policy <> 'include', NULL, revenue_gbp) AS revenue,
           if(odd_churn AND policy <> 'include', NULL, gross_churn_pct) AS churn
    FROM (SELECT *, unnest(['include', 'hold_out', 'hide']) AS policy FROM fact_by_node)
    LEFT JOIN doubts USING (company_id, period_month)
)
SELECT policy, period_month, node_type, node_name, sum(heads)::BIGINT AS headcount,
       sum((churn * arr_gbp * 2^60)::HUGEINT) / 2^60
           / nullif(sum((arr_gbp * 2^60)::HUGEINT) FILTER (churn IS NOT NULL) / 2^60, 0)
           AS gross_churn_pct_arr_weighted,
       sum((revenue * 2^60)::HUGEINT) / 2^60 / nullif(sum(heads), 0) AS revenue_per_head_gbp,
       sum(odd_heads::INT + odd_churn::INT)::BIGINT AS values_doubtful,
       count(treated.headcount) + count(gross_churn_pct) - if(policy = 'hide', values_doubtful, 0) AS values_shown
FROM treated GROUP BY policy, period_month, node_type, node_name
