-- Groups of records whose bags differ between a feed's consecutive submission files.
WITH bags AS (
    SELECT feed_id, nth, [cells[1], cells[2], cells[9]] AS key, list(cells ORDER BY cells) AS bag
    FROM loaded_records WHERE table_name = 'kpi_monthly' GROUP BY feed_id, nth, key
), files AS (
    SELECT feed_id, nth, file_name, lag(file_name) OVER (PARTITION BY feed_id ORDER BY nth) AS previous_file_name
    FROM loaded_files WHERE table_name = 'kpi_monthly'
)
SELECT feed_id, file_name, previous_file_name, key[1] AS company_code, key[2] AS period_month,
       key[3] AS source_extract_date,
       CASE WHEN old.bag IS NULL THEN 'added' WHEN new.bag IS NULL THEN 'deleted' ELSE 'edited' END AS change,
       ifnull(len(old.bag), 0) AS old_rows, ifnull(len(new.bag), 0) AS new_rows
FROM (SELECT * REPLACE (nth + 1 AS nth) FROM bags) old
FULL JOIN bags new USING (feed_id, nth, key)
JOIN files USING (feed_id, nth)
WHERE nth > 1 AND old.bag IS DISTINCT FROM new.bag
