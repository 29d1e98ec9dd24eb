-- Each supplied rate beside every override of its month and currency.
SELECT strptime(feed.month, '%Y-%m')::DATE AS rate_month,
       upper(trim(feed.from_ccy, ' ' || chr(160))) AS from_ccy,
       upper(trim(feed.to_ccy, ' ' || chr(160))) AS to_ccy,
       ifnull(fix.rate, feed.rate) AS rate, feed.rate AS source_rate,
       fix.rate IS NOT NULL AS is_overridden, fix.reason AS override_reason, feed.rate_source
FROM fx_rates_monthly feed
LEFT JOIN fx_rate_overrides fix
       ON fix.month = feed.month
      AND upper(trim(fix.from_ccy, ' ' || chr(160))) = upper(trim(feed.from_ccy, ' ' || chr(160)))
