-- Each distinct rate override, the rates around it, and the ARR converted at its month and currency.
WITH entries AS (
    SELECT DISTINCT *, strptime(month, '%Y-%m')::DATE AS day, upper(trim(from_ccy, ' ' || chr(160))) AS ccy
    FROM fx_rate_overrides
), rates AS (
    SELECT rate_month AS day, from_ccy AS ccy, max(source_rate) AS source_rate, max(rate) AS published_rate
    FROM staged_fx_rates GROUP BY day, ccy
), converted AS (
    SELECT period_month AS day, currency AS ccy, count(*) AS companies, sum(arr_local) AS arr
    FROM company_kpi_monthly WHERE reporting_status = 'reported' AND currency <> 'GBP' GROUP BY day, ccy
)
SELECT entries.* EXCLUDE (day, ccy),
       CASE WHEN rate IS NULL OR entries.ccy = 'GBP' THEN 'ignored' WHEN published_rate IS NULL THEN 'unmatched'
            WHEN rate < max(rate) OVER (PARTITION BY day, ccy) THEN 'outranked'
            WHEN rate < published_rate THEN 'defeated' WHEN rate = source_rate THEN 'no_change'
            WHEN row_number() OVER (PARTITION BY day, ccy, rate ORDER BY from_ccy, reason, approved_by) > 1
                THEN 'repeated'
            ELSE 'applied' END AS outcome,
       source_rate, published_rate, ifnull(companies, 0) AS companies_converted,
       if(outcome = 'applied', ifnull(arr, 0) * (rate - ifnull(source_rate, 0)), NULL) AS arr_effect_gbp
FROM entries LEFT JOIN rates USING (day, ccy) LEFT JOIN converted USING (day, ccy)
