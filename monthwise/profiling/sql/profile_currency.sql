-- Submissions with a blank, misshapen or unexpected currency.
SELECT sent.company_code, period_month, currency, reporting_currency,
       CASE WHEN trim(ifnull(currency, ''), ' ' || chr(160)) = '' THEN 'blank'
            WHEN currency NOT SIMILAR TO '[A-Z]{3}' THEN 'not ISO 4217'
            WHEN currency <> reporting_currency THEN 'differs from reporting_currency' END AS problem
FROM annotated_submissions sent LEFT JOIN companies ON companies.company_code = folded_code
WHERE problem IS NOT NULL
