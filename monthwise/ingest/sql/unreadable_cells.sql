-- Filled number and date cells of the loaded files that are not a plain literal of their type.
WITH typed(table_name, place, column_name, kind) AS (
    VALUES ('kpi_monthly', 3, 'period_end_date', 'date'), ('kpi_monthly', 5, 'revenue', 'bigint'),
           ('kpi_monthly', 6, 'arr', 'bigint'), ('kpi_monthly', 7, 'gross_churn_pct', 'double'),
           ('kpi_monthly', 8, 'headcount', 'int'), ('kpi_monthly', 9, 'source_extract_date', 'date'),
           ('companies', 8, 'investment_date', 'date'), ('companies', 10, 'exit_date', 'date'),
           ('fx_rates_monthly', 4, 'rate', 'double')
)
SELECT table_name, file_name, row_number, column_name, cells[place] AS cell
FROM loaded_records JOIN typed USING (table_name)
WHERE is_newest AND cell IS NOT NULL AND CASE kind
    WHEN 'date' THEN try_cast(regexp_extract(cell, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
    WHEN 'double' THEN try_cast(regexp_extract(cell, '^[-+.eE\d]+$') AS DOUBLE) IS NULL
    WHEN 'bigint' THEN try_cast(regexp_extract(cell, '^[+-]?\d+$') AS BIGINT) IS NULL
    WHEN 'int' THEN try_cast(regexp_extract(cell, '^[+-]?\d+$') AS INT) IS NULL END
