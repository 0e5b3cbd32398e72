WITH p AS {{rule_predictions}},
cls AS (SELECT actual AS c FROM p UNION SELECT predicted FROM p),
pc AS (SELECT c, count(*) FILTER (WHERE p.actual = c AND p.predicted = c) AS tp,
              count(*) FILTER (WHERE p.actual = c) AS sup, count(*) FILTER (WHERE p.predicted = c) AS pred
       FROM cls, p GROUP BY c),
m AS (SELECT c, sup, CASE WHEN pred > 0 THEN tp / pred ELSE 0 END AS prec, CASE WHEN sup > 0 THEN tp / sup ELSE 0 END AS rec FROM pc),
f AS (SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1 FROM m)
SELECT (SELECT avg(CAST(actual = predicted AS DOUBLE)) FROM p) AS accuracy, avg(f1) AS f1_macro,
       avg(rec) FILTER (WHERE sup > 0) AS balanced_accuracy FROM f
