-- Companies and ARR under each quality flag, per node and month.
WITH flagged AS (
    SELECT period_month, node_type, node_name, flag, count(*) AS companies_flagged,
           sum((arr_gbp * 2^60)::HUGEINT) / 2^60 AS arr_gbp
    FROM (SELECT *, unnest(dq_flags) AS flag FROM fact_by_node) GROUP BY period_month, node_type, node_name, flag
)
SELECT flagged.*, flagged.arr_gbp / nullif(node.arr_gbp, 0) AS arr_share
FROM flagged JOIN portfolio_kpi_monthly node USING (period_month, node_type, node_name)
