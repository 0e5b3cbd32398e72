WITH c AS {{cleaned_applications}},
q AS (
SELECT 'age' AS "column", quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.75) AS q3 FROM c
UNION ALL
SELECT 'annual_income' AS "column", quantile_cont(annual_income, 0.25) AS q1, quantile_cont(annual_income, 0.75) AS q3 FROM c
UNION ALL
SELECT 'debt_ratio' AS "column", quantile_cont(debt_ratio, 0.25) AS q1, quantile_cont(debt_ratio, 0.75) AS q3 FROM c
UNION ALL
SELECT 'loan_amount' AS "column", quantile_cont(loan_amount, 0.25) AS q1, quantile_cont(loan_amount, 0.75) AS q3 FROM c
),
f AS (SELECT "column", q1, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
long AS (
SELECT 'age' AS "column", CAST(age AS DOUBLE) AS v FROM c
UNION ALL
SELECT 'annual_income' AS "column", CAST(annual_income AS DOUBLE) AS v FROM c
UNION ALL
SELECT 'debt_ratio' AS "column", CAST(debt_ratio AS DOUBLE) AS v FROM c
UNION ALL
SELECT 'loan_amount' AS "column", CAST(loan_amount AS DOUBLE) AS v FROM c
)
SELECT f."column", f.q1, f.q3, f.lo, f.hi, count(*) FILTER (WHERE l.v < f.lo OR l.v > f.hi) AS n_out
FROM f LEFT JOIN long l ON l."column" = f."column" GROUP BY ALL
