-- Companies grouped by everything they can reach through shared codes.
WITH RECURSIVE held(company_id, code) AS (
    SELECT company_id, nullif(company_code, '') FROM staged_companies
    UNION SELECT company_id, nullif(raw_code, '') FROM company_code_aliases
), reach(company_id, reached) AS (
    SELECT company_id, company_id FROM held
    UNION
    SELECT reach.company_id, theirs.company_id
    FROM reach JOIN held ours ON ours.company_id = reach.reached JOIN held theirs ON theirs.code = ours.code
)
SELECT reach.company_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size,
       count(DISTINCT code) AS group_codes, reach.company_id IN (SELECT company_id FROM companies) AS in_master
FROM reach JOIN held ON held.company_id = reached
GROUP BY reach.company_id
