-- The records of each feed's newest submissions file, typed. What is not a plain literal is null.
SELECT cells[1] AS company_code, cells[2] AS period_month,
       try_cast(regexp_extract(cells[3], '^\d{4}-\d\d-\d\d$') AS DATE) AS period_end_date, cells[4] AS currency,
       try_cast(regexp_extract(cells[5], '^[+-]?\d+$') AS BIGINT) AS revenue,
       try_cast(regexp_extract(cells[6], '^[+-]?\d+$') AS BIGINT) AS arr,
       try_cast(regexp_extract(cells[7], '^[-+.eE\d]+$') AS DOUBLE) AS gross_churn_pct,
       try_cast(regexp_extract(cells[8], '^[+-]?\d+$') AS INT) AS headcount,
       try_cast(regexp_extract(cells[9], '^\d{4}-\d\d-\d\d$') AS DATE) AS source_extract_date
FROM loaded_records WHERE table_name = 'kpi_monthly' AND is_newest
