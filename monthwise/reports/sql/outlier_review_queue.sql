-- The flagged values.
SELECT * EXCLUDE (is_flagged) FROM watched_values WHERE is_flagged
