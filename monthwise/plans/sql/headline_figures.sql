-- The headline measures for every month and grouping: the portfolio, each fund, and each sector and country.
-- Amounts are added as whole multiples of 2^-60, which is exact in any order.
WITH placed AS (
    SELECT fact.*, ifnull(fact.sector, 'Unknown') AS trade, ifnull(hq_country, 'Unknown') AS country,
           (arr_gbp * 2^60)::HUGEINT AS arr_0, (revenue_gbp * 2^60)::HUGEINT AS revenue_0,
           (arr_gbp_prior_month * 2^60)::HUGEINT AS arr_1, (revenue_gbp_prior_month * 2^60)::HUGEINT AS revenue_1,
           (arr_gbp_prior_year * 2^60)::HUGEINT AS arr_12, (revenue_gbp_prior_year * 2^60)::HUGEINT AS revenue_12,
           (arr_gbp * gross_churn_pct * 2^60)::HUGEINT AS churned, if(is_headcount_included, headcount, NULL) AS heads
    FROM company_kpi_monthly fact JOIN companies USING (company_id)
), grouped AS (
    SELECT *, unnest([['portfolio', 'Portfolio'], ['fund', ifnull(fund, 'Portfolio')], ['sector', trade, 'All'],
                      ['country', 'All', country], ['sector_country', trade, country]]) AS cut
    FROM placed
)
SELECT period_month, cut,
       count(nullif(reporting_status, 'not_expected')) AS companies_expected,
       count(nullif(is_headcount_included, false)) AS companies_reported,
       count(nullif(is_headcount_outlier, false)) AS companies_headcount_flagged,
       count(nullif(is_churn_value_outlier, false)) AS companies_churn_flagged,
       sum(arr_0) / 2^60 AS arr_gbp, sum(revenue_0) / 2^60 AS revenue_gbp, sum(heads)::BIGINT AS headcount,
       -- Adding zero times another column leaves out the rows where that column is null.
       sum(churned) / nullif(sum(arr_0 + 0 * churned), 0) AS gross_churn_pct_arr_weighted,
       sum(revenue_0) / 2^60 / nullif(sum(heads), 0) AS revenue_per_head_gbp,
       sum(arr_0 + 0 * arr_1) / nullif(sum(arr_1 + 0 * arr_0), 0) - 1 AS arr_growth_mom_lfl_pct,
       sum(arr_0 + 0 * arr_12) / nullif(sum(arr_12 + 0 * arr_0), 0) - 1 AS arr_growth_yoy_lfl_pct,
       sum(revenue_0 + 0 * revenue_1) / nullif(sum(revenue_1 + 0 * revenue_0), 0) - 1 AS revenue_growth_mom_lfl_pct,
       sum(revenue_0 + 0 * revenue_12) / nullif(sum(revenue_12 + 0 * revenue_0), 0) - 1 AS revenue_growth_yoy_lfl_pct
FROM grouped
GROUP BY period_month, cut
