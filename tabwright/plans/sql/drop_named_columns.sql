SELECT 'application_id' AS "column", 1 AS position
UNION ALL
SELECT 'branch_code' AS "column", 2 AS position
UNION ALL
SELECT 'applied_at' AS "column", 3 AS position
UNION ALL
SELECT 'received_at' AS "column", 4 AS position
UNION ALL
SELECT 'channel' AS "column", 5 AS position
UNION ALL
SELECT 'age' AS "column", 6 AS position
UNION ALL
SELECT 'annual_income' AS "column", 7 AS position
UNION ALL
SELECT 'credit_score_txt' AS "column", 8 AS position
UNION ALL
SELECT 'employment' AS "column", 9 AS position
UNION ALL
SELECT 'employer_sector' AS "column", 10 AS position
UNION ALL
SELECT 'home_owner' AS "column", 11 AS position
UNION ALL
SELECT 'n_dependents' AS "column", 12 AS position
UNION ALL
SELECT 'debt_ratio' AS "column", 13 AS position
UNION ALL
SELECT 'term_months' AS "column", 14 AS position
UNION ALL
SELECT 'promo_code' AS "column", 15 AS position
UNION ALL
SELECT 'phone_ext' AS "column", 16 AS position
UNION ALL
SELECT 'source_system' AS "column", 17 AS position
UNION ALL
SELECT 'loan_amount' AS "column", 18 AS position
UNION ALL
SELECT 'defaulted' AS "column", 19 AS position
