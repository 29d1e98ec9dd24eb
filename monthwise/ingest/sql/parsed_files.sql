-- Each delivered file as a list of records, each a list of unquoted cells. Quotes are taken to come in pairs.
WITH decoded AS (
    SELECT *, regexp_replace(try(decode(content)), '^\x{FEFF}', '') AS text FROM extract_files
), lined AS (
    SELECT *, regexp_extract_all(text || chr(10), '((?:"[^"]*(?:"|$)|[^"\n])*?)(?:\r?\n|$)', 1) AS lines FROM decoded
)
SELECT * EXCLUDE (text, lines), text IS NOT NULL AS is_utf8, len(string_split(text, '"')) % 2 = 1 AS quotes_close,
       [[if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)
         FOR cell IN regexp_extract_all(',' || line, ',((?:"[^"]*"?|[^",])*)', 1)]
        FOR line IN lines IF line <> ''] AS records
FROM lined
