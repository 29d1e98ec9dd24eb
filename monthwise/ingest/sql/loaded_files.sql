-- The loaded files, numbered from the oldest within each feed and table.
SELECT *, row_number() OVER (PARTITION BY feed_id, table_name ORDER BY extract_date, delivered_at, file_name) AS nth,
       nth = count(*) OVER (PARTITION BY feed_id, table_name) AS is_newest
FROM parsed_files
WHERE file_name IN (SELECT file_name FROM ingest_extract_files WHERE outcome = 'loaded')
