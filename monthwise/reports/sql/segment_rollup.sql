-- The headline figures by sector, by country, and by both.
SELECT period_month, cut[1] AS level, cut[2] AS sector, cut[3] AS hq_country, * EXCLUDE (period_month, cut)
FROM headline_figures WHERE len(cut) = 3
