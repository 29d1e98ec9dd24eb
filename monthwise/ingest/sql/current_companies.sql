-- The records of each feed's newest company file, typed.
SELECT cells[1] AS company_id, cells[2] AS company_code, cells[3] AS company_name, cells[4] AS fund,
       cells[5] AS sector, cells[6] AS hq_country, cells[7] AS reporting_currency,
       try_cast(regexp_extract(cells[8], '^\d{4}-\d\d-\d\d$') AS DATE) AS investment_date, cells[9] AS status,
       try_cast(regexp_extract(cells[10], '^\d{4}-\d\d-\d\d$') AS DATE) AS exit_date
FROM loaded_records WHERE table_name = 'companies' AND is_newest
