WITH p AS {{rule_predictions}},
pos AS (SELECT actual AS c FROM p GROUP BY actual ORDER BY count(*), actual LIMIT 1),
s AS (SELECT score, count(*) AS n, count(*) FILTER (WHERE actual = (SELECT c FROM pos)) AS tp FROM p GROUP BY score),
cum AS (SELECT score, tp, sum(n) OVER (ORDER BY score DESC) AS cn, sum(tp) OVER (ORDER BY score DESC) AS ctp FROM s)
SELECT (SELECT c FROM pos) AS positive, sum(tp / (SELECT sum(tp) FROM s) * ctp / cn) AS ap FROM cum
