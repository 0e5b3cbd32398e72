WITH c AS {{cleaned_applications}},
long AS (
SELECT 'age' AS "column", CAST(age AS DOUBLE) AS v FROM c
UNION ALL
SELECT 'annual_income' AS "column", CAST(annual_income AS DOUBLE) AS v FROM c
UNION ALL
SELECT 'debt_ratio' AS "column", CAST(debt_ratio AS DOUBLE) AS v FROM c
UNION ALL
SELECT 'loan_amount' AS "column", CAST(loan_amount AS DOUBLE) AS v FROM c
),
s AS (SELECT "column", avg(v) AS mean, stddev_samp(v) AS sd FROM long GROUP BY "column"),
f AS (SELECT "column", mean, sd, CASE WHEN sd > 0 THEN mean - 3 * sd END AS lo, CASE WHEN sd > 0 THEN mean + 3 * sd END AS hi FROM s)
SELECT f."column", f.mean, f.sd, f.lo, f.hi, count(*) FILTER (WHERE l.v < f.lo OR l.v > f.hi) AS n_out
FROM f LEFT JOIN long l ON l."column" = f."column" GROUP BY ALL
