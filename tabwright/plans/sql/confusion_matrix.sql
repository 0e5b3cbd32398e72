WITH p AS {{rule_predictions}},
cls AS (SELECT actual AS c FROM p UNION SELECT predicted FROM p)
SELECT a.c AS actual, b.c AS predicted, count(p.actual) AS n
FROM cls a CROSS JOIN cls b LEFT JOIN p ON p.actual = a.c AND p.predicted = b.c GROUP BY ALL
