-- Statuses and versions after the rows under query have moved to their confirmed months.
WITH answered AS (
    SELECT sent.* REPLACE (ifnull(currency, reporting_currency) AS currency),
           (SELECT strptime(max(confirmed_month), '%Y-%m')::DATE FROM period_overrides answer
            WHERE sent.is_period_under_query AND answer.company_id = sent.company_id
              AND answer.period_month = strftime(sent.period_month, '%Y-%m')
              AND answer.source_extract_date = sent.source_extract_date) AS target
    FROM staged_submissions sent JOIN staged_companies USING (company_id)
), winners AS (
    SELECT company_id, ifnull(target, period_month) AS month, revenue, arr, currency,
           is_period_under_query AND target IS NULL AS is_doubtful,
           count(*) OVER versions AS copies, count(target) OVER versions AS confirmed
    FROM answered
    WINDOW versions AS (PARTITION BY company_id, ifnull(target, period_month))
    QUALIFY row_number() OVER (versions ORDER BY source_extract_date DESC, raw_revenue DESC, raw_arr DESC,
                               raw_gross_churn_pct DESC, raw_headcount DESC, raw_period_end_date DESC,
                               raw_currency DESC, raw_company_code DESC, currency DESC, period_month DESC) = 1
)
SELECT owed.company_id, owed.period_month,
       CASE WHEN copies IS NULL AND is_exit_month THEN 'not_expected'
            WHEN copies IS NULL THEN if(owed.submission_due_date < as_of_date, 'missing', 'not_yet_reported')
            WHEN is_doubtful THEN 'reported_under_query'
            ELSE if(rate IS NULL, 'reported_not_convertible', 'reported') END AS reporting_status,
       before.reporting_status AS status_before, ifnull(copies, 0) AS version_count,
       ifnull(confirmed, 0) AS versions_confirmed, revenue AS revenue_local, arr AS arr_local
FROM company_months owed
JOIN company_month_status before USING (company_id, period_month)
LEFT JOIN winners ON winners.company_id = owed.company_id AND month = owed.period_month
LEFT JOIN fx_rates_with_base ON rate_month = month AND from_ccy = currency
