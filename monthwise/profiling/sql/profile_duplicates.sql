-- Submissions that occur more than once.
SELECT submission.*, n_copies
FROM (SELECT submission, count(*) AS n_copies FROM kpi_monthly submission GROUP BY submission)
WHERE n_copies > 1
