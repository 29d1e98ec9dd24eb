-- Every version once per cleansing stage, with the weight, figures and rate that the stage gives it.
WITH stages (stage_number, stage) AS (
    VALUES (1, 'as_supplied'), (2, 'codes_resolved'), (3, 'currencies_resolved'), (4, 'repeats_collapsed'),
           (5, 'latest_only'), (6, 'figures_corrected'), (7, 'rates_overridden'), (8, 'queries_held')
), supplied AS (
    SELECT row(company_code, strptime(period_month, '%Y-%m')::DATE, period_end_date, currency, revenue, arr,
               gross_churn_pct, headcount, source_extract_date) AS cells, count(*) AS copies
    FROM kpi_monthly GROUP BY cells
), quotes AS (
    SELECT rate_month AS period_month, from_ccy AS currency, max(source_rate) AS source_rate, max(rate) AS rate
    FROM staged_fx_rates GROUP BY rate_month, from_ccy
), weighed AS (
    SELECT company_id, period_month, stage_number, if(stage_number < 4, copies, 1) AS times,
           if(currency = 'GBP', 1, if(stage_number < 7, source_rate, rate)) AS stage_rate,
           if(stage_number < 6, raw_arr, arr) AS stage_arr, if(stage_number < 6, raw_revenue, revenue) AS stage_revenue,
           if(stage_number < 6, raw_headcount, headcount) AS heads
    FROM versioned_submissions
    JOIN supplied ON cells IS NOT DISTINCT FROM row(raw_company_code, period_month, raw_period_end_date, raw_currency,
        raw_revenue, raw_arr, raw_gross_churn_pct, raw_headcount, source_extract_date)
    LEFT JOIN quotes USING (period_month, currency), stages
    WHERE stage_rate IS NOT NULL
      AND (stage_number >= 2 OR NOT list_has_any(dq_flags, ['code_aliased', 'code_normalised']))
      AND (stage_number >= 3 OR NOT list_has_any(dq_flags, ['currency_mapped', 'currency_inferred']))
      AND (stage_number < 5 OR is_latest) AND (stage_number < 8 OR is_period_under_query IS NOT TRUE)
)
SELECT period_month, node_type, node_name, stage_number, stage, ifnull(sum(times), 0)::BIGINT AS rows_counted,
       ifnull(sum((stage_arr * stage_rate * times * 2^60)::HUGEINT) / 2^60, 0) AS arr_gbp,
       ifnull(sum((stage_revenue * stage_rate * times * 2^60)::HUGEINT) / 2^60, 0) AS revenue_gbp,
       ifnull(sum(heads * times), 0)::BIGINT AS headcount
FROM (SELECT company_id, period_month, node_type, node_name, stages.* FROM fact_by_node, stages)
LEFT JOIN weighed USING (company_id, period_month, stage_number)
GROUP BY period_month, node_type, node_name, stage_number, stage
