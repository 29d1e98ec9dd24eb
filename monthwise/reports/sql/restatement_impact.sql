-- Each node's totals and what restatements contributed to them.
WITH effects AS (
    SELECT period_month, node_type, node_name, count(*) AS companies,
           sum((revenue_restatement_delta_local * fx_rate * 2^60)::HUGEINT) / 2^60 AS revenue,
           sum((arr_restatement_delta_local * fx_rate * 2^60)::HUGEINT) / 2^60 AS arr,
           sum(headcount_restatement_delta)::BIGINT AS heads, max(source_extract_date) AS last_restated_at
    FROM fact_by_node WHERE reporting_status = 'reported' AND is_restated
    GROUP BY period_month, node_type, node_name
)
SELECT period_month, node_type, node_name, revenue_gbp, arr_gbp, ifnull(companies, 0) AS companies_restated,
       ifnull(revenue, 0) AS revenue_delta_gbp, ifnull(arr, 0) AS arr_delta_gbp, ifnull(heads, 0) AS headcount_delta,
       last_restated_at
FROM portfolio_kpi_monthly LEFT JOIN effects USING (period_month, node_type, node_name)
