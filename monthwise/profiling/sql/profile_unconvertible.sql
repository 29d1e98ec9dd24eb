-- Submissions not in GBP whose month and currency have no rate.
SELECT company_code, period_month, currency FROM kpi_monthly
WHERE currency IS DISTINCT FROM 'GBP'
  AND NOT EXISTS (SELECT 1 FROM fx_rates_monthly
                  WHERE month = period_month AND from_ccy = currency AND rate IS NOT NULL)
