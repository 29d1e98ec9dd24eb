-- Several staged rows for one company, month and day.
SELECT company_id, period_month, source_extract_date, count(*) AS row_count,
       list_where(
           ['raw_company_code', 'raw_period_end_date', 'raw_currency', 'raw_revenue', 'raw_arr',
            'raw_gross_churn_pct', 'raw_headcount'],
           [count(DISTINCT [raw_company_code]) > 1, count(DISTINCT [raw_period_end_date]) > 1,
            count(DISTINCT [raw_currency]) > 1, count(DISTINCT [raw_revenue]) > 1, count(DISTINCT [raw_arr]) > 1,
            count(DISTINCT [raw_gross_churn_pct]) > 1, count(DISTINCT [raw_headcount]) > 1]) AS differing_columns
FROM staged_submissions WHERE company_id IS NOT NULL
GROUP BY company_id, period_month, source_extract_date HAVING count(*) > 1
