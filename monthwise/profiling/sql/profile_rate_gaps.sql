-- Months and currencies that each occur in the feed, but never together.
SELECT months.month, currencies.from_ccy FROM fx_rates_monthly months, fx_rates_monthly currencies
EXCEPT SELECT month, from_ccy FROM fx_rates_monthly
