WITH long AS (SELECT loan_amount AS v FROM {{cleaned_amount_applications}} c WHERE loan_amount IS NOT NULL),
span AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS a,
                CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS b FROM long),
bins AS (SELECT CAST(k AS INTEGER) AS bin, s.a + k * (s.b - s.a) / 30 AS lo,
                CASE WHEN k = 29 THEN s.b ELSE s.a + (k + 1) * (s.b - s.a) / 30 END AS hi FROM span s, range(30) t(k)),
counted AS (SELECT CAST(least(floor((l.v - s.a) / ((s.b - s.a) / 30)), 29) AS INTEGER) AS bin, count(*) AS n
            FROM long l, span s GROUP BY ALL)
SELECT b.bin, b.lo, b.hi, coalesce(c.n, 0) AS count FROM bins b LEFT JOIN counted c USING (bin) ORDER BY b.bin
