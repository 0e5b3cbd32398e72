WITH c AS {{cleaned_applications}},
k AS (SELECT defaulted AS class, count(*) AS n FROM c GROUP BY ALL),
t AS (SELECT sum(n) AS total, count(*) AS k, min(n) AS mn FROM k)
SELECT class, n, n / total AS share, (t.k >= 2 AND mn / total < 0.2) AS imbalanced,
  CASE WHEN t.k >= 2 AND mn / total < 0.2 THEN 'F1 (macro)' ELSE 'Accuracy' END AS default_metric,
  CASE WHEN t.k >= 2 AND mn / total < 0.2 THEN 'class_weight' ELSE 'none' END AS weighting,
  t.k = 2 AS pr_auc_offered
FROM k, t
