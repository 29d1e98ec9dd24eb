-- The outlier rule under each candidate multiple.
WITH trials AS (
    SELECT metric, unnest([2, 3, 4, 5, 10]) AS multiple FROM unnest(['headcount', 'gross_churn_pct']) metrics(metric)
), judged AS (
    SELECT *, value > multiple * trailing_median OR value < trailing_median / multiple AS is_far,
           if(metric = 'headcount', is_far, value <> 0 AND (is_far OR value < 0.1 OR value > 10)) AS is_hit
    FROM trials LEFT JOIN watched_values USING (metric)
)
SELECT metric, multiple, count(value) AS values_checked, count(*) FILTER (is_hit) AS values_flagged,
       count(DISTINCT company_id) FILTER (is_hit) AS companies_flagged,
       count(*) FILTER (is_hit AND is_confirmed) AS flagged_confirmed
FROM judged GROUP BY metric, multiple
