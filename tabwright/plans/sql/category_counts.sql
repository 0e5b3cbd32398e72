WITH long AS (
SELECT 'branch_code' AS "column", coalesce(branch_code, 'nan') AS v, branch_code AS raw FROM applications
UNION ALL
SELECT 'channel' AS "column", coalesce(channel, 'nan') AS v, channel AS raw FROM applications
UNION ALL
SELECT 'credit_score_txt' AS "column", coalesce(credit_score_txt, 'nan') AS v, credit_score_txt AS raw FROM applications
UNION ALL
SELECT 'employment' AS "column", coalesce(employment, 'nan') AS v, employment AS raw FROM applications
UNION ALL
SELECT 'employer_sector' AS "column", coalesce(employer_sector, 'nan') AS v, employer_sector AS raw FROM applications
UNION ALL
SELECT 'promo_code' AS "column", coalesce(promo_code, 'nan') AS v, promo_code AS raw FROM applications
UNION ALL
SELECT 'phone_ext' AS "column", coalesce(phone_ext, 'nan') AS v, phone_ext AS raw FROM applications
UNION ALL
SELECT 'source_system' AS "column", coalesce(source_system, 'nan') AS v, source_system AS raw FROM applications
UNION ALL
SELECT 'defaulted' AS "column", coalesce(defaulted, 'nan') AS v, defaulted AS raw FROM applications
UNION ALL
SELECT 'notes' AS "column", coalesce(notes, 'nan') AS v, notes AS raw FROM applications
UNION ALL
SELECT 'home_owner' AS "column", coalesce(CASE WHEN home_owner THEN 'True' WHEN NOT home_owner THEN 'False' END, 'nan') AS v, CASE WHEN home_owner THEN 'True' WHEN NOT home_owner THEN 'False' END AS raw FROM applications
),
low AS (SELECT "column" FROM long GROUP BY "column" HAVING count(DISTINCT raw) <= 30),
vc AS (SELECT "column", v, count(*) AS n FROM long WHERE "column" IN (SELECT "column" FROM low) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, v COLLATE "binary") AS r FROM vc)
SELECT "column", CAST(r AS INTEGER) AS rank, v AS value, n AS count FROM ranked WHERE r <= 8
