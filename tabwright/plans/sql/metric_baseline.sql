WITH c AS {{cleaned_applications}},
k AS (SELECT defaulted AS class, count(*) / (SELECT count(*) FROM c) AS s FROM c GROUP BY ALL)
SELECT 'Accuracy' AS metric, max(s) AS baseline FROM k UNION ALL SELECT 'PR-AUC', min(s) FROM k
UNION ALL SELECT 'F1 (macro)', 1.0 / count(*) FROM k UNION ALL SELECT 'Balanced Acc', 1.0 / count(*) FROM k
