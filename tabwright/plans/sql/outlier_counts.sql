WITH c AS {{cleaned_applications}},
long AS (
SELECT 'application_id' AS "column", CAST(application_id AS DOUBLE) AS v FROM c
UNION ALL
SELECT 'age' AS "column", CAST(age AS DOUBLE) AS v FROM c
UNION ALL
SELECT 'annual_income' AS "column", CAST(annual_income AS DOUBLE) AS v FROM c
UNION ALL
SELECT 'credit_score_txt' AS "column", CAST(credit_score_txt AS DOUBLE) AS v FROM c
UNION ALL
SELECT 'n_dependents' AS "column", CAST(n_dependents AS DOUBLE) AS v FROM c
UNION ALL
SELECT 'debt_ratio' AS "column", CAST(debt_ratio AS DOUBLE) AS v FROM c
UNION ALL
SELECT 'term_months' AS "column", CAST(term_months AS DOUBLE) AS v FROM c
UNION ALL
SELECT 'loan_amount' AS "column", CAST(loan_amount AS DOUBLE) AS v FROM c
),
q AS (SELECT "column", quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM long GROUP BY "column"),
f AS (SELECT "column", q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f."column", count(*) FILTER (WHERE l.v < f.lo OR l.v > f.hi) AS n_out,
       round_even(100.0 * count(*) FILTER (WHERE l.v < f.lo OR l.v > f.hi) / count(*), 2) AS pct
FROM f JOIN long l ON l."column" = f."column" GROUP BY f."column"
