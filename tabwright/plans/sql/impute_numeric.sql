WITH c AS {{cleaned_applications}},
s AS (SELECT quantile_cont(age, 0.5) AS med_age, avg(annual_income) AS inc,
      (SELECT n_dependents FROM c WHERE n_dependents IS NOT NULL GROUP BY n_dependents ORDER BY count(*) DESC, n_dependents LIMIT 1) AS dep FROM c)
SELECT application_id, coalesce(CAST(n.age AS DOUBLE), s.med_age) AS age, coalesce(annual_income, s.inc) AS annual_income,
       coalesce(CAST(n_dependents AS DOUBLE), s.dep) AS n_dependents, coalesce(debt_ratio, 0.0) AS debt_ratio
FROM (SELECT * REPLACE (CASE WHEN NOT isnan(annual_income) THEN annual_income END AS annual_income, CASE WHEN NOT isnan(debt_ratio) THEN debt_ratio END AS debt_ratio) FROM new_applications) n, s
