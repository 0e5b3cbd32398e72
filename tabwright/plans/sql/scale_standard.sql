WITH c AS {{cleaned_applications}},
s AS (SELECT
  avg(age) AS m_age, stddev_pop(age) AS s_age,
  avg(annual_income) AS m_annual_income, stddev_pop(annual_income) AS s_annual_income,
  avg(debt_ratio) AS m_debt_ratio, stddev_pop(debt_ratio) AS s_debt_ratio,
  avg(term_months) AS m_term_months, stddev_pop(term_months) AS s_term_months
  FROM c)
SELECT application_id,
  (CAST(age AS DOUBLE) - m_age) / CASE WHEN s_age = 0 THEN 1 ELSE s_age END AS age,
  (CAST(annual_income AS DOUBLE) - m_annual_income) / CASE WHEN s_annual_income = 0 THEN 1 ELSE s_annual_income END AS annual_income,
  (CAST(debt_ratio AS DOUBLE) - m_debt_ratio) / CASE WHEN s_debt_ratio = 0 THEN 1 ELSE s_debt_ratio END AS debt_ratio,
  (CAST(term_months AS DOUBLE) - m_term_months) / CASE WHEN s_term_months = 0 THEN 1 ELSE s_term_months END AS term_months
FROM (SELECT * REPLACE (CASE WHEN NOT isnan(annual_income) THEN annual_income END AS annual_income, CASE WHEN NOT isnan(debt_ratio) THEN debt_ratio END AS debt_ratio) FROM new_applications) n, s
