WITH d AS (SELECT DISTINCT * FROM {{raw_applications}})
SELECT "column", round_even(100.0 * nulls / n, 2) AS missing_pct,
       (100.0 * nulls / n > 60 AND "column" <> 'defaulted') AS dropped
FROM (
SELECT 'application_id' AS "column", count(*) FILTER (WHERE application_id IS NULL) AS nulls, count(*) AS n FROM d
UNION ALL
SELECT 'branch_code' AS "column", count(*) FILTER (WHERE branch_code IS NULL) AS nulls, count(*) AS n FROM d
UNION ALL
SELECT 'applied_at' AS "column", count(*) FILTER (WHERE applied_at IS NULL) AS nulls, count(*) AS n FROM d
UNION ALL
SELECT 'received_at' AS "column", count(*) FILTER (WHERE received_at IS NULL) AS nulls, count(*) AS n FROM d
UNION ALL
SELECT 'channel' AS "column", count(*) FILTER (WHERE channel IS NULL) AS nulls, count(*) AS n FROM d
UNION ALL
SELECT 'age' AS "column", count(*) FILTER (WHERE age IS NULL) AS nulls, count(*) AS n FROM d
UNION ALL
SELECT 'annual_income' AS "column", count(*) FILTER (WHERE annual_income IS NULL) AS nulls, count(*) AS n FROM d
UNION ALL
SELECT 'credit_score_txt' AS "column", count(*) FILTER (WHERE credit_score_txt IS NULL) AS nulls, count(*) AS n FROM d
UNION ALL
SELECT 'employment' AS "column", count(*) FILTER (WHERE employment IS NULL) AS nulls, count(*) AS n FROM d
UNION ALL
SELECT 'employer_sector' AS "column", count(*) FILTER (WHERE employer_sector IS NULL) AS nulls, count(*) AS n FROM d
UNION ALL
SELECT 'home_owner' AS "column", count(*) FILTER (WHERE home_owner IS NULL) AS nulls, count(*) AS n FROM d
UNION ALL
SELECT 'n_dependents' AS "column", count(*) FILTER (WHERE n_dependents IS NULL) AS nulls, count(*) AS n FROM d
UNION ALL
SELECT 'debt_ratio' AS "column", count(*) FILTER (WHERE debt_ratio IS NULL) AS nulls, count(*) AS n FROM d
UNION ALL
SELECT 'term_months' AS "column", count(*) FILTER (WHERE term_months IS NULL) AS nulls, count(*) AS n FROM d
UNION ALL
SELECT 'promo_code' AS "column", count(*) FILTER (WHERE promo_code IS NULL) AS nulls, count(*) AS n FROM d
UNION ALL
SELECT 'phone_ext' AS "column", count(*) FILTER (WHERE phone_ext IS NULL) AS nulls, count(*) AS n FROM d
UNION ALL
SELECT 'source_system' AS "column", count(*) FILTER (WHERE source_system IS NULL) AS nulls, count(*) AS n FROM d
UNION ALL
SELECT 'loan_amount' AS "column", count(*) FILTER (WHERE loan_amount IS NULL) AS nulls, count(*) AS n FROM d
UNION ALL
SELECT 'defaulted' AS "column", count(*) FILTER (WHERE defaulted IS NULL) AS nulls, count(*) AS n FROM d
UNION ALL
SELECT 'notes' AS "column", count(*) FILTER (WHERE notes IS NULL) AS nulls, count(*) AS n FROM d
) s
