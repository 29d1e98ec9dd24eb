-- The fact as of 10 August against today's.
WITH old AS (
    WITH reporting_day AS (SELECT DATE '2026-08-10' AS day),
         kpi_monthly AS (SELECT * FROM kpi_monthly WHERE source_extract_date <= DATE '2026-08-10')
    SELECT * FROM (${company_kpi_monthly})
)
SELECT company_id, period_month,
       CASE WHEN old.as_of_date IS NULL THEN 'added' WHEN new.as_of_date IS NULL THEN 'deleted'
            ELSE 'edited' END AS change,
       if(change <> 'edited', [], list_where(
           ['reporting_status', 'currency', 'revenue_local', 'arr_local', 'fx_rate', 'gross_churn_pct', 'headcount',
            'revenue_ltm_months_available', 'dq_flags'],
           [old.reporting_status IS DISTINCT FROM new.reporting_status, old.currency IS DISTINCT FROM new.currency,
            old.revenue_local IS DISTINCT FROM new.revenue_local, old.arr_local IS DISTINCT FROM new.arr_local,
            old.fx_rate IS DISTINCT FROM new.fx_rate, old.gross_churn_pct IS DISTINCT FROM new.gross_churn_pct,
            old.headcount IS DISTINCT FROM new.headcount,
            old.revenue_ltm_months_available IS DISTINCT FROM new.revenue_ltm_months_available,
            old.dq_flags IS DISTINCT FROM new.dq_flags])) AS changed_columns,
       old.reporting_status AS old_status, new.reporting_status AS new_status,
       old.arr_gbp AS old_arr_gbp, new.arr_gbp AS new_arr_gbp
FROM old FULL JOIN company_kpi_monthly new USING (company_id, period_month)
WHERE change <> 'edited' OR len(changed_columns) > 0
