SELECT 'defaulted' AS target, v AS class, CAST(row_number() OVER (ORDER BY v COLLATE "binary") - 1 AS INTEGER) AS index
FROM (SELECT DISTINCT defaulted AS v FROM applications WHERE defaulted IS NOT NULL)
UNION ALL
SELECT 'grade', v, CAST(row_number() OVER (ORDER BY v COLLATE "binary") - 1 AS INTEGER)
FROM (SELECT DISTINCT grade AS v FROM measurements WHERE grade IS NOT NULL)
