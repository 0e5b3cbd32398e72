WITH c AS {{cleaned_applications}},
s AS (SELECT
  CAST(min(age) AS DOUBLE) AS lo_age, CAST(max(age) AS DOUBLE) AS hi_age,
  CAST(min(annual_income) AS DOUBLE) AS lo_annual_income, CAST(max(annual_income) AS DOUBLE) AS hi_annual_income,
  CAST(min(debt_ratio) AS DOUBLE) AS lo_debt_ratio, CAST(max(debt_ratio) AS DOUBLE) AS hi_debt_ratio,
  CAST(min(term_months) AS DOUBLE) AS lo_term_months, CAST(max(term_months) AS DOUBLE) AS hi_term_months
  FROM c)
SELECT application_id,
  (CAST(age AS DOUBLE) - lo_age) / CASE WHEN hi_age = lo_age THEN 1 ELSE hi_age - lo_age END AS age,
  (CAST(annual_income AS DOUBLE) - lo_annual_income) / CASE WHEN hi_annual_income = lo_annual_income THEN 1 ELSE hi_annual_income - lo_annual_income END AS annual_income,
  (CAST(debt_ratio AS DOUBLE) - lo_debt_ratio) / CASE WHEN hi_debt_ratio = lo_debt_ratio THEN 1 ELSE hi_debt_ratio - lo_debt_ratio END AS debt_ratio,
  (CAST(term_months AS DOUBLE) - lo_term_months) / CASE WHEN hi_term_months = lo_term_months THEN 1 ELSE hi_term_months - lo_term_months END AS term_months
FROM (SELECT * REPLACE (CASE WHEN NOT isnan(annual_income) THEN annual_income END AS annual_income, CASE WHEN NOT isnan(debt_ratio) THEN debt_ratio END AS debt_ratio) FROM new_applications) n, s
