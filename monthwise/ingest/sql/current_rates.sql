-- The records of each feed's newest rates file, typed.
SELECT cells[1] AS month, cells[2] AS from_ccy, cells[3] AS to_ccy,
       try_cast(regexp_extract(cells[4], '^[-+.eE\d]+$') AS DOUBLE) AS rate, cells[5] AS rate_source
FROM loaded_records WHERE table_name = 'fx_rates_monthly' AND is_newest
