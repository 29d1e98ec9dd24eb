-- The spread of 12 * revenue / ARR per code. Ratios are kept as fractions so that the rounding is exact.
WITH fractions AS (
    SELECT company_code_clean,
           list({'n': 12 * revenue::HUGEINT, 'd': arr::HUGEINT} ORDER BY revenue / arr)
               FILTER (revenue IS NOT NULL AND arr <> 0) AS ratios
    FROM annotated_submissions GROUP BY company_code_clean
), picked AS (
    SELECT company_code_clean, ratios[1] AS low, ratios[-1] AS high,
           ratios[(len(ratios) + 1) // 2] AS a, ratios[len(ratios) // 2 + 1] AS b
    FROM fractions
)
SELECT company_code_clean, round(200 * low.n // low.d / 2) / 100 AS min_ratio,
       round(100 * (a.n * b.d + b.n * a.d) // (a.d * b.d) / 2) / 100 AS median_ratio,
       round(200 * high.n // high.d / 2) / 100 AS max_ratio
FROM picked
