WITH raw AS (
SELECT 'age' AS "column", CAST(age AS DOUBLE) AS v FROM {{raw_applications}} a WHERE age IS NOT NULL
UNION ALL
SELECT 'annual_income' AS "column", CAST(annual_income AS DOUBLE) AS v FROM {{raw_applications}} a WHERE annual_income IS NOT NULL
UNION ALL
SELECT 'debt_ratio' AS "column", CAST(debt_ratio AS DOUBLE) AS v FROM {{raw_applications}} a WHERE debt_ratio IS NOT NULL
UNION ALL
SELECT 'loan_amount' AS "column", CAST(loan_amount AS DOUBLE) AS v FROM {{raw_applications}} a WHERE loan_amount IS NOT NULL
),
cl AS (
SELECT 'age' AS "column", CAST(age AS DOUBLE) AS v FROM {{cleaned_applications}} c WHERE age IS NOT NULL
UNION ALL
SELECT 'annual_income' AS "column", CAST(annual_income AS DOUBLE) AS v FROM {{cleaned_applications}} c WHERE annual_income IS NOT NULL
UNION ALL
SELECT 'debt_ratio' AS "column", CAST(debt_ratio AS DOUBLE) AS v FROM {{cleaned_applications}} c WHERE debt_ratio IS NOT NULL
UNION ALL
SELECT 'loan_amount' AS "column", CAST(loan_amount AS DOUBLE) AS v FROM {{cleaned_applications}} c WHERE loan_amount IS NOT NULL
),
fen AS (SELECT "column", quantile_cont(v, 0.25) - 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) AS lo,
               quantile_cont(v, 0.75) + 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) AS hi FROM cl GROUP BY "column"),
clipped AS (SELECT "column", CASE WHEN v < lo THEN lo WHEN v > hi THEN hi ELSE v END AS v FROM cl JOIN fen USING ("column"))
SELECT 'raw' AS stage, "column", q1, med AS median, q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_out
FROM raw JOIN (SELECT "column", quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med,
                 quantile_cont(v, 0.75) AS q3 FROM raw GROUP BY "column") USING ("column")
GROUP BY ALL
UNION ALL
SELECT 'clean' AS stage, "column", q1, med AS median, q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_out
FROM clipped JOIN (SELECT "column", quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med,
                 quantile_cont(v, 0.75) AS q3 FROM clipped GROUP BY "column") USING ("column")
GROUP BY ALL
