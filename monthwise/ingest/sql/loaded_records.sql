-- The data records of the loaded files, with empty cells as null.
SELECT * EXCLUDE (record), [nullif(cell, '') FOR cell IN record] AS cells
FROM (SELECT file_name, feed_id, table_name, extract_date, nth, is_newest,
             unnest(records[2:]) AS record, unnest(range(1, len(records))) AS row_number
      FROM loaded_files)
