-- Runs of consecutive company files that list a company with the same cells.
WITH files AS (
    SELECT file_name, row_number() OVER feed AS step, lead(extract_date) OVER feed AS next_date
    FROM (SELECT DISTINCT ON (feed_id, extract_date) * FROM loaded_files
          WHERE table_name = 'companies' ORDER BY nth DESC)
    WINDOW feed AS (PARTITION BY feed_id ORDER BY extract_date)
), listed AS (
    SELECT *, step - dense_rank() OVER (PARTITION BY feed_id, cells ORDER BY step) AS run
    FROM loaded_records JOIN files USING (file_name)
)
SELECT feed_id, cells[1] AS company_id, cells[2] AS company_code, cells[3] AS company_name, cells[4] AS fund,
       cells[5] AS sector, cells[6] AS hq_country, cells[7] AS reporting_currency, cells[8] AS investment_date,
       cells[9] AS status, cells[10] AS exit_date, min(extract_date) AS valid_from,
       last(next_date ORDER BY step) AS valid_to, valid_to IS NULL AS is_current
FROM listed GROUP BY feed_id, cells, run
