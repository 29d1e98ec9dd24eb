-- Typed codes that are not six plain capitals.
SELECT company_code, hex(encode(company_code)) AS code_hex, period_month
FROM kpi_monthly WHERE (company_code SIMILAR TO '[A-Z]{6}') IS NOT TRUE
