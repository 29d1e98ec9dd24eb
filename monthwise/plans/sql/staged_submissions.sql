-- Distinct submissions with company, currency, figures and period cleansed, and every fix flagged.
WITH looked_up AS (
    SELECT sent, known_as.company_id AS id_by_alias, master.company_id AS id_by_code, iso.currency AS iso_code,
           ifnull(known_as.company_id, master.company_id) AS id,
           strptime(sent.period_month, '%Y-%m')::DATE AS first_day
    FROM (SELECT DISTINCT *, upper(trim(company_code, ' ' || chr(160))) AS code,
                 nullif(upper(trim(currency, ' ' || chr(160))), '') AS ccy
          FROM kpi_monthly) sent
    LEFT JOIN staged_companies master ON master.company_code = sent.code
    LEFT JOIN currency_aliases iso ON iso.raw_currency = sent.ccy
    LEFT JOIN company_code_aliases known_as
           ON known_as.raw_code = sent.code
          AND ifnull(known_as.valid_from, '') <= sent.period_month
          AND ifnull(known_as.valid_to, 'open') >= sent.period_month
), reviewed AS (
    SELECT *, (SELECT map_from_entries(list((metric, best)))
               FROM (SELECT metric, max(corrected_value) AS best FROM kpi_overrides fix
                     WHERE fix.company_id = id AND fix.period_month = sent.period_month GROUP BY metric)) AS fixes
    FROM looked_up
)
SELECT id AS company_id, sent.code AS company_code, sent.company_code AS raw_company_code,
       first_day AS period_month, last_day(first_day) AS period_end_date,
       sent.period_end_date AS raw_period_end_date,
       ifnull(iso_code, sent.ccy) AS currency, sent.currency AS raw_currency,
       ifnull(fixes['revenue']::BIGINT, sent.revenue) AS revenue,
       ifnull(fixes['arr']::BIGINT, sent.arr) AS arr,
       ifnull(fixes['gross_churn_pct'], sent.gross_churn_pct) AS gross_churn_pct,
       ifnull(fixes['headcount']::INT, sent.headcount) AS headcount,
       sent.revenue AS raw_revenue, sent.arr AS raw_arr, sent.gross_churn_pct AS raw_gross_churn_pct,
       sent.headcount AS raw_headcount, sent.source_extract_date AS source_extract_date,
       id_by_alias IS NOT NULL AS is_code_aliased,
       if(id_by_code IS NULL OR is_code_aliased, false, sent.code <> sent.company_code) AS is_code_normalised,
       iso_code IS NOT NULL AS is_currency_mapped,
       fixes['revenue'] IS NOT NULL AS is_revenue_corrected,
       fixes['arr'] IS NOT NULL AS is_arr_corrected,
       fixes['gross_churn_pct'] IS NOT NULL AS is_churn_value_corrected,
       fixes['headcount'] IS NOT NULL AS is_headcount_corrected,
       sent.period_end_date - last_day(first_day) = 1 AS is_period_end_derived,
       sent.period_end_date - last_day(first_day) NOT BETWEEN 0 AND 1
           OR sent.source_extract_date < last_day(first_day) AS is_period_under_query,
       list_where(
           ['code_aliased', 'code_normalised', 'currency_mapped', 'revenue_corrected', 'arr_corrected',
            'churn_value_corrected', 'headcount_corrected', 'period_end_derived', 'period_under_query'],
           [is_code_aliased, is_code_normalised, is_currency_mapped, is_revenue_corrected, is_arr_corrected,
            is_churn_value_corrected, is_headcount_corrected, is_period_end_derived IS TRUE,
            is_period_under_query IS TRUE]) AS dq_flags
FROM reviewed
