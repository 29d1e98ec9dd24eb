-- Both kinds of growth and both kinds of headcount per node and month.
WITH wider AS (
    SELECT period_month, node_type, node_name, count(*) AS companies, sum(headcount)::BIGINT AS heads
    FROM fact_by_node WHERE reporting_status IN ('reported', 'reported_not_convertible')
    GROUP BY period_month, node_type, node_name
), month_ago AS (
    SELECT * REPLACE ((period_month + INTERVAL 1 MONTH)::DATE AS period_month) FROM portfolio_kpi_monthly
), year_ago AS (
    SELECT * REPLACE ((period_month + INTERVAL 12 MONTH)::DATE AS period_month) FROM portfolio_kpi_monthly
)
SELECT period_month, node_type, node_name, node.companies_reported,
       ifnull(companies, 0) AS companies_with_unconvertible, node.headcount, heads AS headcount_with_unconvertible,
       node.arr_growth_mom_lfl_pct, node.arr_gbp / nullif(month_ago.arr_gbp, 0) - 1 AS arr_growth_mom_total_pct,
       node.arr_growth_yoy_lfl_pct, node.arr_gbp / nullif(year_ago.arr_gbp, 0) - 1 AS arr_growth_yoy_total_pct,
       node.revenue_growth_mom_lfl_pct,
       node.revenue_gbp / nullif(month_ago.revenue_gbp, 0) - 1 AS revenue_growth_mom_total_pct,
       node.revenue_growth_yoy_lfl_pct,
       node.revenue_gbp / nullif(year_ago.revenue_gbp, 0) - 1 AS revenue_growth_yoy_total_pct
FROM portfolio_kpi_monthly node
LEFT JOIN wider USING (period_month, node_type, node_name)
LEFT JOIN month_ago USING (period_month, node_type, node_name)
LEFT JOIN year_ago USING (period_month, node_type, node_name)
