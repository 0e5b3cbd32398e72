WITH c AS {{cleaned_applications}},
s AS (SELECT
  quantile_cont(age, 0.5) AS md_age, quantile_cont(age, 0.75) - quantile_cont(age, 0.25) AS iq_age,
  quantile_cont(annual_income, 0.5) AS md_annual_income, quantile_cont(annual_income, 0.75) - quantile_cont(annual_income, 0.25) AS iq_annual_income,
  quantile_cont(debt_ratio, 0.5) AS md_debt_ratio, quantile_cont(debt_ratio, 0.75) - quantile_cont(debt_ratio, 0.25) AS iq_debt_ratio,
  quantile_cont(term_months, 0.5) AS md_term_months, quantile_cont(term_months, 0.75) - quantile_cont(term_months, 0.25) AS iq_term_months
  FROM c)
SELECT application_id,
  (CAST(age AS DOUBLE) - md_age) / CASE WHEN iq_age = 0 THEN 1 ELSE iq_age END AS age,
  (CAST(annual_income AS DOUBLE) - md_annual_income) / CASE WHEN iq_annual_income = 0 THEN 1 ELSE iq_annual_income END AS annual_income,
  (CAST(debt_ratio AS DOUBLE) - md_debt_ratio) / CASE WHEN iq_debt_ratio = 0 THEN 1 ELSE iq_debt_ratio END AS debt_ratio,
  (CAST(term_months AS DOUBLE) - md_term_months) / CASE WHEN iq_term_months = 0 THEN 1 ELSE iq_term_months END AS term_months
FROM (SELECT * REPLACE (CASE WHEN NOT isnan(annual_income) THEN annual_income END AS annual_income, CASE WHEN NOT isnan(debt_ratio) THEN debt_ratio END AS debt_ratio) FROM new_applications) n, s
