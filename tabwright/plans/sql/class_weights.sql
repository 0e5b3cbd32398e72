WITH c AS {{cleaned_applications}},
k AS (SELECT defaulted AS class, count(*) AS n FROM c GROUP BY ALL)
SELECT class, n, (SELECT sum(n) FROM k) / ((SELECT count(*) FROM k) * n) AS weight FROM k
