-- Fact rows that do not have both GBP amounts when reported, and neither otherwise.
SELECT company_id, period_month, reporting_status, revenue_gbp, arr_gbp
FROM company_kpi_monthly WHERE list_count([revenue_gbp, arr_gbp]) <> if(reporting_status = 'reported', 2, 0)
