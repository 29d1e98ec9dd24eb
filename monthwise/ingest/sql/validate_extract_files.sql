-- One verdict per delivered file.
WITH compared AS (
    SELECT *, ifnull(records[1], []) AS header,
           string_split(CASE table_name
               WHEN 'kpi_monthly' THEN 'company_code,period_month,period_end_date,currency,revenue,arr,'
                                       || 'gross_churn_pct,headcount,source_extract_date'
               WHEN 'companies' THEN 'company_id,company_code,company_name,fund,sector,hq_country,'
                                     || 'reporting_currency,investment_date,status,exit_date'
               WHEN 'fx_rates_monthly' THEN 'month,from_ccy,to_ccy,rate,rate_source' END, ',') AS expected
    FROM parsed_files
)
SELECT file_name, table_name,
       CASE WHEN NOT is_utf8 THEN 'not_utf8' WHEN header <> expected THEN 'bad_header'
            WHEN NOT quotes_close OR list_unique([len(record) FOR record IN records]) > 1 THEN 'bad_row'
            ELSE 'ok' END AS verdict,
       if(verdict = 'ok', len(records) - 1, NULL) AS row_count,
       if(is_utf8, [name FOR name IN expected IF NOT list_contains(header, name)], NULL) AS missing_columns,
       if(is_utf8, [name FOR name IN header IF NOT list_contains(expected, name)], NULL) AS extra_columns
FROM compared
