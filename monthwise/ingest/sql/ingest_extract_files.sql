-- What becomes of each file when all are loaded into an empty raw layer.
WITH judged AS (
    SELECT *, first(file_name) OVER (PARTITION BY content, verdict ORDER BY delivered_at, file_name) AS original
    FROM extract_files JOIN validate_extract_files USING (file_name, table_name)
)
SELECT file_name, feed_id, table_name, extract_date,
       CASE WHEN verdict <> 'ok' THEN 'rejected' WHEN original <> file_name THEN 'skipped' ELSE 'loaded' END AS outcome,
       if(outcome = 'skipped', original, NULL) AS duplicate_of, if(outcome = 'loaded', row_count, 0) AS rows_loaded
FROM judged
