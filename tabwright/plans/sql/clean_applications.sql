WITH t AS ({{typed_applications}}),
r AS (SELECT count(*) AS n, count(credit_score_txt) AS parsed FROM t),
raw AS (SELECT count(credit_score_txt) AS nn FROM applications),
d AS (SELECT DISTINCT * FROM t),
dc AS (SELECT count(*) AS n, count(*) FILTER (WHERE promo_code IS NULL) AS promo_null,
              count(*) FILTER (WHERE defaulted IS NULL) AS no_target FROM d)
SELECT 'coerce' AS step, 'credit_score_txt' AS "column", raw.nn - r.parsed AS affected FROM r, raw
UNION ALL SELECT 'dedupe', NULL, r.n - dc.n FROM r, dc WHERE r.n > dc.n
UNION ALL SELECT 'drop_sparse', 'promo_code', dc.promo_null FROM dc
UNION ALL SELECT 'drop_missing_target', NULL, dc.no_target FROM dc WHERE dc.no_target > 0
