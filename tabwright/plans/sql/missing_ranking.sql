WITH a AS {{raw_applications}},
s AS (
SELECT 'application_id' AS "column", count(*) FILTER (WHERE application_id IS NULL) AS missing, count(*) AS n FROM a
UNION ALL
SELECT 'branch_code' AS "column", count(*) FILTER (WHERE branch_code IS NULL) AS missing, count(*) AS n FROM a
UNION ALL
SELECT 'applied_at' AS "column", count(*) FILTER (WHERE applied_at IS NULL) AS missing, count(*) AS n FROM a
UNION ALL
SELECT 'received_at' AS "column", count(*) FILTER (WHERE received_at IS NULL) AS missing, count(*) AS n FROM a
UNION ALL
SELECT 'channel' AS "column", count(*) FILTER (WHERE channel IS NULL) AS missing, count(*) AS n FROM a
UNION ALL
SELECT 'age' AS "column", count(*) FILTER (WHERE age IS NULL) AS missing, count(*) AS n FROM a
UNION ALL
SELECT 'annual_income' AS "column", count(*) FILTER (WHERE annual_income IS NULL) AS missing, count(*) AS n FROM a
UNION ALL
SELECT 'credit_score_txt' AS "column", count(*) FILTER (WHERE credit_score_txt IS NULL) AS missing, count(*) AS n FROM a
UNION ALL
SELECT 'employment' AS "column", count(*) FILTER (WHERE employment IS NULL) AS missing, count(*) AS n FROM a
UNION ALL
SELECT 'employer_sector' AS "column", count(*) FILTER (WHERE employer_sector IS NULL) AS missing, count(*) AS n FROM a
UNION ALL
SELECT 'home_owner' AS "column", count(*) FILTER (WHERE home_owner IS NULL) AS missing, count(*) AS n FROM a
UNION ALL
SELECT 'n_dependents' AS "column", count(*) FILTER (WHERE n_dependents IS NULL) AS missing, count(*) AS n FROM a
UNION ALL
SELECT 'debt_ratio' AS "column", count(*) FILTER (WHERE debt_ratio IS NULL) AS missing, count(*) AS n FROM a
UNION ALL
SELECT 'term_months' AS "column", count(*) FILTER (WHERE term_months IS NULL) AS missing, count(*) AS n FROM a
UNION ALL
SELECT 'promo_code' AS "column", count(*) FILTER (WHERE promo_code IS NULL) AS missing, count(*) AS n FROM a
UNION ALL
SELECT 'phone_ext' AS "column", count(*) FILTER (WHERE phone_ext IS NULL) AS missing, count(*) AS n FROM a
UNION ALL
SELECT 'source_system' AS "column", count(*) FILTER (WHERE source_system IS NULL) AS missing, count(*) AS n FROM a
UNION ALL
SELECT 'loan_amount' AS "column", count(*) FILTER (WHERE loan_amount IS NULL) AS missing, count(*) AS n FROM a
UNION ALL
SELECT 'defaulted' AS "column", count(*) FILTER (WHERE defaulted IS NULL) AS missing, count(*) AS n FROM a
UNION ALL
SELECT 'notes' AS "column", count(*) FILTER (WHERE notes IS NULL) AS missing, count(*) AS n FROM a
)
SELECT CAST(row_number() OVER (ORDER BY missing / n DESC, "column") AS INTEGER) AS rank, "column", missing,
       round_even(100.0 * missing / n, 2) AS missing_pct
FROM s WHERE missing > 0 ORDER BY rank LIMIT 25
