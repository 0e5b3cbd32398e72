WITH d AS (SELECT DISTINCT * FROM {{raw_applications}}),
s AS (
SELECT 'application_id' AS "column", true AS id_type, count(application_id) AS n_non_null, count(DISTINCT application_id) AS n_distinct FROM d
UNION ALL
SELECT 'branch_code' AS "column", true AS id_type, count(branch_code) AS n_non_null, count(DISTINCT branch_code) AS n_distinct FROM d
UNION ALL
SELECT 'applied_at' AS "column", true AS id_type, count(applied_at) AS n_non_null, count(DISTINCT applied_at) AS n_distinct FROM d
UNION ALL
SELECT 'received_at' AS "column", true AS id_type, count(received_at) AS n_non_null, count(DISTINCT received_at) AS n_distinct FROM d
UNION ALL
SELECT 'channel' AS "column", true AS id_type, count(channel) AS n_non_null, count(DISTINCT channel) AS n_distinct FROM d
UNION ALL
SELECT 'age' AS "column", true AS id_type, count(age) AS n_non_null, count(DISTINCT age) AS n_distinct FROM d
UNION ALL
SELECT 'annual_income' AS "column", false AS id_type, count(annual_income) AS n_non_null, count(DISTINCT annual_income) AS n_distinct FROM d
UNION ALL
SELECT 'credit_score_txt' AS "column", true AS id_type, count(credit_score_txt) AS n_non_null, count(DISTINCT credit_score_txt) AS n_distinct FROM d
UNION ALL
SELECT 'employment' AS "column", true AS id_type, count(employment) AS n_non_null, count(DISTINCT employment) AS n_distinct FROM d
UNION ALL
SELECT 'employer_sector' AS "column", true AS id_type, count(employer_sector) AS n_non_null, count(DISTINCT employer_sector) AS n_distinct FROM d
UNION ALL
SELECT 'home_owner' AS "column", true AS id_type, count(home_owner) AS n_non_null, count(DISTINCT home_owner) AS n_distinct FROM d
UNION ALL
SELECT 'n_dependents' AS "column", true AS id_type, count(n_dependents) AS n_non_null, count(DISTINCT n_dependents) AS n_distinct FROM d
UNION ALL
SELECT 'debt_ratio' AS "column", false AS id_type, count(debt_ratio) AS n_non_null, count(DISTINCT debt_ratio) AS n_distinct FROM d
UNION ALL
SELECT 'term_months' AS "column", true AS id_type, count(term_months) AS n_non_null, count(DISTINCT term_months) AS n_distinct FROM d
UNION ALL
SELECT 'promo_code' AS "column", true AS id_type, count(promo_code) AS n_non_null, count(DISTINCT promo_code) AS n_distinct FROM d
UNION ALL
SELECT 'phone_ext' AS "column", true AS id_type, count(phone_ext) AS n_non_null, count(DISTINCT phone_ext) AS n_distinct FROM d
UNION ALL
SELECT 'source_system' AS "column", true AS id_type, count(source_system) AS n_non_null, count(DISTINCT source_system) AS n_distinct FROM d
UNION ALL
SELECT 'loan_amount' AS "column", false AS id_type, count(loan_amount) AS n_non_null, count(DISTINCT loan_amount) AS n_distinct FROM d
UNION ALL
SELECT 'notes' AS "column", true AS id_type, count(notes) AS n_non_null, count(DISTINCT notes) AS n_distinct FROM d
)
SELECT "column", CASE WHEN id_type AND n_non_null > 20 AND n_distinct = n_non_null THEN 'id' ELSE 'constant' END AS reason,
       n_non_null, n_distinct
FROM s WHERE (id_type AND n_non_null > 20 AND n_distinct = n_non_null) OR n_distinct <= 1
