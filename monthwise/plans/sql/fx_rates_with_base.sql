-- The greatest rate of each month and currency, and GBP at 1.
SELECT rate_month, from_ccy, max(rate) AS rate, bool_or(is_overridden) AS is_overridden
FROM staged_fx_rates WHERE from_ccy <> 'GBP' GROUP BY rate_month, from_ccy
UNION SELECT rate_month, 'GBP', 1, false FROM staged_fx_rates
UNION SELECT period_month, 'GBP', 1, false FROM reporting_months
