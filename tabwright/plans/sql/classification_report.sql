WITH p AS {{rule_predictions}},
cls AS (SELECT actual AS c FROM p UNION SELECT predicted FROM p),
pc AS (SELECT c, count(*) FILTER (WHERE p.actual = c AND p.predicted = c) AS tp,
              count(*) FILTER (WHERE p.actual = c) AS sup, count(*) FILTER (WHERE p.predicted = c) AS pred
       FROM cls, p GROUP BY c),
m AS (SELECT c, sup, CASE WHEN pred > 0 THEN tp / pred ELSE 0 END AS prec, CASE WHEN sup > 0 THEN tp / sup ELSE 0 END AS rec FROM pc),
f AS (SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1 FROM m)
, n AS (SELECT count(*) AS n, avg(CAST(actual = predicted AS DOUBLE)) AS acc FROM p)
SELECT c AS label, round_even(prec, 3) AS precision, round_even(rec, 3) AS recall, round_even(f1, 3) AS f1, sup AS support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, round_even(acc, 3), n FROM n
UNION ALL SELECT 'macro avg', round_even(avg(prec), 3), round_even(avg(rec), 3), round_even(avg(f1), 3), (SELECT n FROM n) FROM f
UNION ALL SELECT 'weighted avg', round_even(sum(prec * sup) / sum(sup), 3), round_even(sum(rec * sup) / sum(sup), 3),
       round_even(sum(f1 * sup) / sum(sup), 3), (SELECT n FROM n) FROM f
