-- Supplied rates more than 10% from the currency's previous one.
SELECT month, from_ccy, rate, prev_rate, round(rate / nullif(prev_rate, 0) - 1, 3) AS pct_change
FROM (SELECT *, lag(rate) OVER (PARTITION BY from_ccy ORDER BY month, rate) AS prev_rate FROM fx_rates_monthly)
WHERE if(prev_rate = 0, rate <> 0, abs(rate / prev_rate - 1) > 0.1)
