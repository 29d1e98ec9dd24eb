-- Staged rates more than 10% from the currency's previous one.
SELECT rate_month, from_ccy, rate, prev_rate, rate / nullif(prev_rate, 0) - 1 AS pct_change
FROM (SELECT *, lag(rate) OVER (PARTITION BY from_ccy ORDER BY rate_month, rate) AS prev_rate FROM staged_fx_rates)
WHERE abs(pct_change) > 0.1 OR (prev_rate = 0 AND rate <> 0)
