SELECT application_id, received_at, loan_amount AS actual, 0.35 * annual_income AS predicted
FROM (SELECT DISTINCT * FROM {{raw_applications}}) d
WHERE loan_amount IS NOT NULL AND annual_income IS NOT NULL
