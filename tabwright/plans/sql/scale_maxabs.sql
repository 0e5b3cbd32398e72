WITH c AS {{cleaned_applications}},
s AS (SELECT
  CAST(max(abs(age)) AS DOUBLE) AS mx_age,
  CAST(max(abs(annual_income)) AS DOUBLE) AS mx_annual_income,
  CAST(max(abs(debt_ratio)) AS DOUBLE) AS mx_debt_ratio,
  CAST(max(abs(term_months)) AS DOUBLE) AS mx_term_months
  FROM c)
SELECT application_id,
  CAST(age AS DOUBLE) / CASE WHEN mx_age = 0 THEN 1 ELSE mx_age END AS age,
  CAST(annual_income AS DOUBLE) / CASE WHEN mx_annual_income = 0 THEN 1 ELSE mx_annual_income END AS annual_income,
  CAST(debt_ratio AS DOUBLE) / CASE WHEN mx_debt_ratio = 0 THEN 1 ELSE mx_debt_ratio END AS debt_ratio,
  CAST(term_months AS DOUBLE) / CASE WHEN mx_term_months = 0 THEN 1 ELSE mx_term_months END AS term_months
FROM (SELECT * REPLACE (CASE WHEN NOT isnan(annual_income) THEN annual_income END AS annual_income, CASE WHEN NOT isnan(debt_ratio) THEN debt_ratio END AS debt_ratio) FROM new_applications) n, s
