-- Raw submissions with their month's bounds, their folded code, and that code followed through the aliases.
WITH folded AS (
    SELECT *, upper(translate(company_code, chr(1040), 'A')) AS folded_code,
           strptime(period_month, '%Y-%m')::DATE AS month_start, last_day(month_start) AS month_end
    FROM kpi_monthly
)
SELECT *, ifnull((SELECT min(companies.company_code)
                  FROM company_code_aliases JOIN companies USING (company_id)
                  WHERE raw_code = folded_code
                    AND period_month BETWEEN ifnull(valid_from, '') AND ifnull(valid_to, 'open')),
                 folded_code) AS company_code_clean
FROM folded
