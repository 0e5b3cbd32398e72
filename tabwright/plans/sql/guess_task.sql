WITH c AS {{cleaned_applications}}
SELECT 'application_id' AS "column", count(DISTINCT application_id) AS n_distinct, CASE WHEN count(DISTINCT application_id) > 15 THEN 'regression' ELSE 'classification' END AS task FROM c
UNION ALL
SELECT 'branch_code' AS "column", count(DISTINCT branch_code) AS n_distinct, 'classification' AS task FROM c
UNION ALL
SELECT 'applied_at' AS "column", count(DISTINCT applied_at) AS n_distinct, 'classification' AS task FROM c
UNION ALL
SELECT 'received_at' AS "column", count(DISTINCT received_at) AS n_distinct, 'classification' AS task FROM c
UNION ALL
SELECT 'channel' AS "column", count(DISTINCT channel) AS n_distinct, 'classification' AS task FROM c
UNION ALL
SELECT 'age' AS "column", count(DISTINCT age) AS n_distinct, CASE WHEN count(DISTINCT age) > 15 THEN 'regression' ELSE 'classification' END AS task FROM c
UNION ALL
SELECT 'annual_income' AS "column", count(DISTINCT annual_income) AS n_distinct, CASE WHEN count(DISTINCT annual_income) > 15 THEN 'regression' ELSE 'classification' END AS task FROM c
UNION ALL
SELECT 'credit_score_txt' AS "column", count(DISTINCT credit_score_txt) AS n_distinct, CASE WHEN count(DISTINCT credit_score_txt) > 15 THEN 'regression' ELSE 'classification' END AS task FROM c
UNION ALL
SELECT 'employment' AS "column", count(DISTINCT employment) AS n_distinct, 'classification' AS task FROM c
UNION ALL
SELECT 'employer_sector' AS "column", count(DISTINCT employer_sector) AS n_distinct, 'classification' AS task FROM c
UNION ALL
SELECT 'home_owner' AS "column", count(DISTINCT home_owner) AS n_distinct, 'classification' AS task FROM c
UNION ALL
SELECT 'n_dependents' AS "column", count(DISTINCT n_dependents) AS n_distinct, CASE WHEN count(DISTINCT n_dependents) > 15 THEN 'regression' ELSE 'classification' END AS task FROM c
UNION ALL
SELECT 'debt_ratio' AS "column", count(DISTINCT debt_ratio) AS n_distinct, CASE WHEN count(DISTINCT debt_ratio) > 15 THEN 'regression' ELSE 'classification' END AS task FROM c
UNION ALL
SELECT 'term_months' AS "column", count(DISTINCT term_months) AS n_distinct, CASE WHEN count(DISTINCT term_months) > 15 THEN 'regression' ELSE 'classification' END AS task FROM c
UNION ALL
SELECT 'phone_ext' AS "column", count(DISTINCT phone_ext) AS n_distinct, 'classification' AS task FROM c
UNION ALL
SELECT 'source_system' AS "column", count(DISTINCT source_system) AS n_distinct, 'classification' AS task FROM c
UNION ALL
SELECT 'loan_amount' AS "column", count(DISTINCT loan_amount) AS n_distinct, CASE WHEN count(DISTINCT loan_amount) > 15 THEN 'regression' ELSE 'classification' END AS task FROM c
UNION ALL
SELECT 'defaulted' AS "column", count(DISTINCT defaulted) AS n_distinct, 'classification' AS task FROM c
UNION ALL
SELECT 'notes' AS "column", count(DISTINCT notes) AS n_distinct, 'classification' AS task FROM c
