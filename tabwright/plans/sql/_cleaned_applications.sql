SELECT * EXCLUDE (promo_code) FROM (SELECT DISTINCT * FROM {{typed_applications}}) d WHERE defaulted IS NOT NULL
