WITH a AS {{raw_applications}}
SELECT "column", data_type, kind, missing, round_even(100.0 * missing / n, 2) AS missing_pct, n_distinct FROM (
SELECT 'application_id' AS "column", 'bigint' AS data_type, 'numeric' AS kind, count(*) FILTER (WHERE application_id IS NULL) AS missing, count(*) AS n, count(DISTINCT application_id) AS n_distinct FROM a
UNION ALL
SELECT 'branch_code' AS "column", 'string' AS data_type, 'categorical' AS kind, count(*) FILTER (WHERE branch_code IS NULL) AS missing, count(*) AS n, count(DISTINCT branch_code) AS n_distinct FROM a
UNION ALL
SELECT 'applied_at' AS "column", 'timestamp' AS data_type, 'categorical' AS kind, count(*) FILTER (WHERE applied_at IS NULL) AS missing, count(*) AS n, count(DISTINCT applied_at) AS n_distinct FROM a
UNION ALL
SELECT 'received_at' AS "column", 'timestamp' AS data_type, 'categorical' AS kind, count(*) FILTER (WHERE received_at IS NULL) AS missing, count(*) AS n, count(DISTINCT received_at) AS n_distinct FROM a
UNION ALL
SELECT 'channel' AS "column", 'string' AS data_type, 'categorical' AS kind, count(*) FILTER (WHERE channel IS NULL) AS missing, count(*) AS n, count(DISTINCT channel) AS n_distinct FROM a
UNION ALL
SELECT 'age' AS "column", 'bigint' AS data_type, 'numeric' AS kind, count(*) FILTER (WHERE age IS NULL) AS missing, count(*) AS n, count(DISTINCT age) AS n_distinct FROM a
UNION ALL
SELECT 'annual_income' AS "column", 'double' AS data_type, 'numeric' AS kind, count(*) FILTER (WHERE annual_income IS NULL) AS missing, count(*) AS n, count(DISTINCT annual_income) AS n_distinct FROM a
UNION ALL
SELECT 'credit_score_txt' AS "column", 'string' AS data_type, 'categorical' AS kind, count(*) FILTER (WHERE credit_score_txt IS NULL) AS missing, count(*) AS n, count(DISTINCT credit_score_txt) AS n_distinct FROM a
UNION ALL
SELECT 'employment' AS "column", 'string' AS data_type, 'categorical' AS kind, count(*) FILTER (WHERE employment IS NULL) AS missing, count(*) AS n, count(DISTINCT employment) AS n_distinct FROM a
UNION ALL
SELECT 'employer_sector' AS "column", 'string' AS data_type, 'categorical' AS kind, count(*) FILTER (WHERE employer_sector IS NULL) AS missing, count(*) AS n, count(DISTINCT employer_sector) AS n_distinct FROM a
UNION ALL
SELECT 'home_owner' AS "column", 'boolean' AS data_type, 'categorical' AS kind, count(*) FILTER (WHERE home_owner IS NULL) AS missing, count(*) AS n, count(DISTINCT home_owner) AS n_distinct FROM a
UNION ALL
SELECT 'n_dependents' AS "column", 'bigint' AS data_type, 'numeric' AS kind, count(*) FILTER (WHERE n_dependents IS NULL) AS missing, count(*) AS n, count(DISTINCT n_dependents) AS n_distinct FROM a
UNION ALL
SELECT 'debt_ratio' AS "column", 'double' AS data_type, 'numeric' AS kind, count(*) FILTER (WHERE debt_ratio IS NULL) AS missing, count(*) AS n, count(DISTINCT debt_ratio) AS n_distinct FROM a
UNION ALL
SELECT 'term_months' AS "column", 'bigint' AS data_type, 'numeric' AS kind, count(*) FILTER (WHERE term_months IS NULL) AS missing, count(*) AS n, count(DISTINCT term_months) AS n_distinct FROM a
UNION ALL
SELECT 'promo_code' AS "column", 'string' AS data_type, 'categorical' AS kind, count(*) FILTER (WHERE promo_code IS NULL) AS missing, count(*) AS n, count(DISTINCT promo_code) AS n_distinct FROM a
UNION ALL
SELECT 'phone_ext' AS "column", 'string' AS data_type, 'categorical' AS kind, count(*) FILTER (WHERE phone_ext IS NULL) AS missing, count(*) AS n, count(DISTINCT phone_ext) AS n_distinct FROM a
UNION ALL
SELECT 'source_system' AS "column", 'string' AS data_type, 'categorical' AS kind, count(*) FILTER (WHERE source_system IS NULL) AS missing, count(*) AS n, count(DISTINCT source_system) AS n_distinct FROM a
UNION ALL
SELECT 'loan_amount' AS "column", 'double' AS data_type, 'numeric' AS kind, count(*) FILTER (WHERE loan_amount IS NULL) AS missing, count(*) AS n, count(DISTINCT loan_amount) AS n_distinct FROM a
UNION ALL
SELECT 'defaulted' AS "column", 'string' AS data_type, 'categorical' AS kind, count(*) FILTER (WHERE defaulted IS NULL) AS missing, count(*) AS n, count(DISTINCT defaulted) AS n_distinct FROM a
UNION ALL
SELECT 'notes' AS "column", 'string' AS data_type, 'categorical' AS kind, count(*) FILTER (WHERE notes IS NULL) AS missing, count(*) AS n, count(DISTINCT notes) AS n_distinct FROM a
) s
