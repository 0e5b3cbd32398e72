WITH p AS {{income_rule}}
SELECT count(*) AS n,
  CASE WHEN var_pop(actual) = 0 THEN CASE WHEN sum((actual - predicted) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum((actual - predicted) ^ 2) / (var_pop(actual) * count(*)) END AS r2,
  sqrt(sum((actual - predicted) ^ 2) / count(*)) AS rmse, avg(abs(actual - predicted)) AS mae
FROM p
