-- Raw rows and their defects per day of receipt.
WITH marked AS (
    SELECT *, upper(trim(company_code, ' ' || chr(160))) AS code,
           last_day(strptime(period_month, '%Y-%m')) AS month_end
    FROM kpi_monthly
)
SELECT source_extract_date, count(*) AS rows_received,
       count(*) FILTER ((company_code SIMILAR TO '[A-Z]{6}') IS NOT TRUE) AS bad_code_format,
       count(*) FILTER (
           NOT EXISTS (SELECT 1 FROM staged_companies master WHERE master.company_code = code)
           AND NOT EXISTS (SELECT 1 FROM company_code_aliases WHERE raw_code = code
                           AND period_month BETWEEN ifnull(valid_from, '') AND ifnull(valid_to, 'open'))
       ) AS unmapped_code,
       count(*) FILTER (period_end_date <> month_end) AS bad_period_end,
       count(*) FILTER (abs(source_extract_date - month_end - 8) > 2) AS outside_window
FROM marked GROUP BY source_extract_date
