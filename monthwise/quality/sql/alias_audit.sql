-- Each distinct alias, compared with every submission, alias and company of its code.
WITH entries AS (
    SELECT raw_code, company_id, valid_from, valid_to, count(*) AS copies,
           ifnull(valid_from, '') AS opens, ifnull(valid_to, 'open') AS closes
    FROM company_code_aliases GROUP BY raw_code, company_id, valid_from, valid_to
)
SELECT entry.* EXCLUDE (opens, closes),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM kpi_monthly)
        WHERE upper(trim(company_code, ' ' || chr(160))) = entry.raw_code
          AND period_month BETWEEN entry.opens AND entry.closes) AS submissions_matched,
       greatest((SELECT count(*) - 1 FROM entries other
                 WHERE other.raw_code = entry.raw_code
                   AND greatest(other.opens, entry.opens) <= least(other.closes, entry.closes)), 0)
           AS overlapping_aliases,
       EXISTS (SELECT 1 FROM companies master WHERE master.company_id = entry.company_id) AS is_company_known,
       EXISTS (SELECT 1 FROM staged_companies master
               WHERE master.company_code = entry.raw_code AND master.company_id <> entry.company_id)
           AS captures_master_code
FROM entries entry
