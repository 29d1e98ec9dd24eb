-- The default as-of date.
SELECT DATE '2026-09-10' AS day
