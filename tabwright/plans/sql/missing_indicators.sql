SELECT application_id, CAST(age IS NULL AS DOUBLE) AS age_missing,
  CAST(annual_income IS NULL AS DOUBLE) AS annual_income_missing, CAST(debt_ratio IS NULL AS DOUBLE) AS debt_ratio_missing,
  CAST(n_dependents IS NULL AS DOUBLE) AS n_dependents_missing
FROM (SELECT * REPLACE (CASE WHEN NOT isnan(annual_income) THEN annual_income END AS annual_income, CASE WHEN NOT isnan(debt_ratio) THEN debt_ratio END AS debt_ratio) FROM new_applications) n
