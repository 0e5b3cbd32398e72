WITH long AS (
SELECT 'branch_code' AS "column", branch_code AS v FROM applications
UNION ALL
SELECT 'channel' AS "column", channel AS v FROM applications
UNION ALL
SELECT 'credit_score_txt' AS "column", credit_score_txt AS v FROM applications
UNION ALL
SELECT 'employment' AS "column", employment AS v FROM applications
UNION ALL
SELECT 'employer_sector' AS "column", employer_sector AS v FROM applications
UNION ALL
SELECT 'promo_code' AS "column", promo_code AS v FROM applications
UNION ALL
SELECT 'phone_ext' AS "column", phone_ext AS v FROM applications
UNION ALL
SELECT 'source_system' AS "column", source_system AS v FROM applications
UNION ALL
SELECT 'defaulted' AS "column", defaulted AS v FROM applications
UNION ALL
SELECT 'notes' AS "column", notes AS v FROM applications
UNION ALL
SELECT 'home_owner' AS "column", CASE WHEN home_owner THEN 'True' WHEN NOT home_owner THEN 'False' END AS v FROM applications
),
vc AS (SELECT "column", v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, v COLLATE "binary") AS r FROM vc),
cols AS (SELECT DISTINCT "column" FROM long)
SELECT cols."column", coalesce(sum(vc.n), 0) AS count, count(vc.v) AS unique,
       (SELECT v FROM ranked WHERE ranked."column" = cols."column" AND r = 1) AS top,
       (SELECT n FROM ranked WHERE ranked."column" = cols."column" AND r = 1) AS freq
FROM cols LEFT JOIN vc ON vc."column" = cols."column" GROUP BY cols."column"
