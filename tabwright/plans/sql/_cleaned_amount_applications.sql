SELECT * EXCLUDE (promo_code) FROM (SELECT DISTINCT * FROM {{typed_applications}}) d WHERE loan_amount IS NOT NULL
