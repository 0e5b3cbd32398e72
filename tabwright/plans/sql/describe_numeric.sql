WITH a AS {{raw_applications}},
long AS (
SELECT 'application_id' AS "column", 0 AS pos, CAST(application_id AS DOUBLE) AS v FROM a
UNION ALL
SELECT 'age' AS "column", 1 AS pos, CAST(age AS DOUBLE) AS v FROM a
UNION ALL
SELECT 'annual_income' AS "column", 2 AS pos, CAST(annual_income AS DOUBLE) AS v FROM a
UNION ALL
SELECT 'n_dependents' AS "column", 3 AS pos, CAST(n_dependents AS DOUBLE) AS v FROM a
UNION ALL
SELECT 'debt_ratio' AS "column", 4 AS pos, CAST(debt_ratio AS DOUBLE) AS v FROM a
UNION ALL
SELECT 'term_months' AS "column", 5 AS pos, CAST(term_months AS DOUBLE) AS v FROM a
UNION ALL
SELECT 'loan_amount' AS "column", 6 AS pos, CAST(loan_amount AS DOUBLE) AS v FROM a
)
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY "column", pos ORDER BY pos
