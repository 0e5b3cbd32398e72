SELECT "column", non_null, parsed, CASE WHEN non_null > 0 THEN parsed / non_null END AS rate,
       coalesce(non_null > 0 AND parsed / non_null >= 0.9, false) AS converted
FROM (
SELECT 'branch_code' AS "column", count(branch_code) AS non_null, count(*) FILTER (WHERE regexp_full_match(branch_code, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')) AS parsed FROM applications
UNION ALL
SELECT 'channel' AS "column", count(channel) AS non_null, count(*) FILTER (WHERE regexp_full_match(channel, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')) AS parsed FROM applications
UNION ALL
SELECT 'credit_score_txt' AS "column", count(credit_score_txt) AS non_null, count(*) FILTER (WHERE regexp_full_match(credit_score_txt, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')) AS parsed FROM applications
UNION ALL
SELECT 'employment' AS "column", count(employment) AS non_null, count(*) FILTER (WHERE regexp_full_match(employment, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')) AS parsed FROM applications
UNION ALL
SELECT 'employer_sector' AS "column", count(employer_sector) AS non_null, count(*) FILTER (WHERE regexp_full_match(employer_sector, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')) AS parsed FROM applications
UNION ALL
SELECT 'promo_code' AS "column", count(promo_code) AS non_null, count(*) FILTER (WHERE regexp_full_match(promo_code, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')) AS parsed FROM applications
UNION ALL
SELECT 'phone_ext' AS "column", count(phone_ext) AS non_null, count(*) FILTER (WHERE regexp_full_match(phone_ext, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')) AS parsed FROM applications
UNION ALL
SELECT 'source_system' AS "column", count(source_system) AS non_null, count(*) FILTER (WHERE regexp_full_match(source_system, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')) AS parsed FROM applications
UNION ALL
SELECT 'defaulted' AS "column", count(defaulted) AS non_null, count(*) FILTER (WHERE regexp_full_match(defaulted, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')) AS parsed FROM applications
UNION ALL
SELECT 'notes' AS "column", count(notes) AS non_null, count(*) FILTER (WHERE regexp_full_match(notes, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')) AS parsed FROM applications
) s
