WITH c AS {{cleaned_applications}},
f AS (SELECT
  quantile_cont(age, 0.25) - 1.5 * (quantile_cont(age, 0.75) - quantile_cont(age, 0.25)) AS lo_age,
  quantile_cont(age, 0.75) + 1.5 * (quantile_cont(age, 0.75) - quantile_cont(age, 0.25)) AS hi_age,
  quantile_cont(age, 0.5) AS med_age,
  quantile_cont(annual_income, 0.25) - 1.5 * (quantile_cont(annual_income, 0.75) - quantile_cont(annual_income, 0.25)) AS lo_annual_income,
  quantile_cont(annual_income, 0.75) + 1.5 * (quantile_cont(annual_income, 0.75) - quantile_cont(annual_income, 0.25)) AS hi_annual_income,
  quantile_cont(annual_income, 0.5) AS med_annual_income,
  quantile_cont(debt_ratio, 0.25) - 1.5 * (quantile_cont(debt_ratio, 0.75) - quantile_cont(debt_ratio, 0.25)) AS lo_debt_ratio,
  quantile_cont(debt_ratio, 0.75) + 1.5 * (quantile_cont(debt_ratio, 0.75) - quantile_cont(debt_ratio, 0.25)) AS hi_debt_ratio,
  quantile_cont(debt_ratio, 0.5) AS med_debt_ratio,
  quantile_cont(loan_amount, 0.25) - 1.5 * (quantile_cont(loan_amount, 0.75) - quantile_cont(loan_amount, 0.25)) AS lo_loan_amount,
  quantile_cont(loan_amount, 0.75) + 1.5 * (quantile_cont(loan_amount, 0.75) - quantile_cont(loan_amount, 0.25)) AS hi_loan_amount,
  quantile_cont(loan_amount, 0.5) AS med_loan_amount
  FROM c)
SELECT application_id, received_at,
  CASE WHEN age < lo_age THEN lo_age WHEN age > hi_age THEN hi_age ELSE CAST(age AS DOUBLE) END AS age,
  CASE WHEN annual_income < lo_annual_income THEN lo_annual_income WHEN annual_income > hi_annual_income THEN hi_annual_income ELSE CAST(annual_income AS DOUBLE) END AS annual_income,
  CASE WHEN debt_ratio < lo_debt_ratio THEN lo_debt_ratio WHEN debt_ratio > hi_debt_ratio THEN hi_debt_ratio ELSE CAST(debt_ratio AS DOUBLE) END AS debt_ratio,
  CASE WHEN loan_amount < lo_loan_amount THEN lo_loan_amount WHEN loan_amount > hi_loan_amount THEN hi_loan_amount ELSE CAST(loan_amount AS DOUBLE) END AS loan_amount
FROM c, f
