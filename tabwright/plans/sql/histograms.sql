WITH m AS {{raw_measurements}},
long AS (
SELECT 'f01' AS "column", f01 AS v FROM m WHERE f01 IS NOT NULL
UNION ALL
SELECT 'f02' AS "column", f02 AS v FROM m WHERE f02 IS NOT NULL
UNION ALL
SELECT 'f03' AS "column", f03 AS v FROM m WHERE f03 IS NOT NULL
UNION ALL
SELECT 'f04' AS "column", f04 AS v FROM m WHERE f04 IS NOT NULL
UNION ALL
SELECT 'f05' AS "column", f05 AS v FROM m WHERE f05 IS NOT NULL
UNION ALL
SELECT 'f06' AS "column", f06 AS v FROM m WHERE f06 IS NOT NULL
UNION ALL
SELECT 'f07' AS "column", f07 AS v FROM m WHERE f07 IS NOT NULL
UNION ALL
SELECT 'f08' AS "column", f08 AS v FROM m WHERE f08 IS NOT NULL
UNION ALL
SELECT 'f09' AS "column", f09 AS v FROM m WHERE f09 IS NOT NULL
UNION ALL
SELECT 'f10' AS "column", f10 AS v FROM m WHERE f10 IS NOT NULL
),
span AS (SELECT "column", CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS a,
                CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS b FROM long GROUP BY "column"),
bins AS (SELECT s."column", CAST(k AS INTEGER) AS bin, s.a + k * (s.b - s.a) / 25 AS lo,
                CASE WHEN k = 24 THEN s.b ELSE s.a + (k + 1) * (s.b - s.a) / 25 END AS hi
         FROM span s, range(25) t(k)),
counted AS (SELECT l."column", CAST(least(floor((l.v - s.a) / ((s.b - s.a) / 25)), 24) AS INTEGER) AS bin, count(*) AS n
            FROM long l JOIN span s USING ("column") GROUP BY ALL)
SELECT b."column", b.bin, b.lo, b.hi, coalesce(c.n, 0) AS count FROM bins b LEFT JOIN counted c USING ("column", bin)
ORDER BY b."column", b.bin
