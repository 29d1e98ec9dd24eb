-- What became of the rows of each submitted month, counted in the models themselves.
WITH steps(period_month, step) AS (
    SELECT strptime(period_month, '%Y-%m')::DATE, 'received' FROM kpi_monthly
    UNION ALL SELECT strptime(period_month, '%Y-%m')::DATE, 'different' FROM (SELECT DISTINCT * FROM kpi_monthly)
    UNION ALL SELECT period_month, 'staged' FROM staged_submissions
    UNION ALL SELECT period_month, 'versioned' FROM versioned_submissions
    UNION ALL SELECT period_month, 'latest' FROM monthly_latest
    UNION ALL SELECT period_month, 'known' FROM monthly_latest SEMI JOIN companies USING (company_id)
    UNION ALL SELECT period_month, 'shown' FROM company_month_status WHERE source_extract_date IS NOT NULL
)
SELECT period_month, received, received - different AS exact_repeats, staged - different AS multiplied,
       staged - versioned AS unresolved, versioned - latest AS superseded, latest - known AS unknown_company,
       known - shown AS outside_calendar, shown AS in_fact
FROM steps PIVOT (count(*) FOR step IN ('received', 'different', 'staged', 'versioned', 'latest', 'known', 'shown'))
