SELECT * REPLACE (
  CASE WHEN NOT isnan(annual_income) THEN annual_income END AS annual_income,
  CASE WHEN NOT isnan(debt_ratio) THEN debt_ratio END AS debt_ratio,
  CASE WHEN NOT isnan(loan_amount) THEN loan_amount END AS loan_amount)
FROM applications
