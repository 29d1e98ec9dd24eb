-- Each company's month against the month before, summed by what happened to it.
WITH before AS (
    SELECT * REPLACE ((period_month + INTERVAL 1 MONTH)::DATE AS period_month) FROM fact_by_node
), steps AS (
    SELECT period_month, node_type, node_name, before.arr_gbp AS opening, after.arr_gbp AS closing,
           ifnull(after.reporting_status, 'not_expected') = 'not_expected' AS has_left,
           if(opening + closing IS NOT NULL AND before.currency = after.currency,
              before.arr_local * (after.fx_rate - before.fx_rate), 0) AS by_rate
    FROM before FULL JOIN fact_by_node after USING (company_id, period_month, node_type, node_name)
)
SELECT period_month, node_type, node_name, ifnull(sum((opening * 2^60)::HUGEINT) / 2^60, 0) AS opening_arr,
       ifnull(sum((closing * 2^60)::HUGEINT) FILTER (opening IS NULL) / 2^60, 0) AS entered_arr,
       ifnull(sum((opening * 2^60)::HUGEINT) FILTER (closing IS NULL AND has_left) / 2^60, 0) AS exited_arr,
       ifnull(sum((opening * 2^60)::HUGEINT) FILTER (closing IS NULL AND NOT has_left) / 2^60, 0) AS unreported_arr,
       sum((by_rate * 2^60)::HUGEINT) / 2^60 AS fx_effect,
       ifnull(sum(((closing - opening - by_rate) * 2^60)::HUGEINT) / 2^60, 0) AS underlying_change,
       ifnull(sum((closing * 2^60)::HUGEINT) / 2^60, 0) AS closing_arr
FROM steps
WHERE period_month BETWEEN DATE '2024-10-01' AND DATE '2026-08-01' AND ifnull(opening, closing) IS NOT NULL
GROUP BY period_month, node_type, node_name
