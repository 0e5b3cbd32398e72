WITH m AS (SELECT DISTINCT * FROM {{raw_measurements}} r),
f AS (SELECT
  quantile_cont(f01, 0.25) - 1.5 * (quantile_cont(f01, 0.75) - quantile_cont(f01, 0.25)) AS lo_f01,
  quantile_cont(f01, 0.75) + 1.5 * (quantile_cont(f01, 0.75) - quantile_cont(f01, 0.25)) AS hi_f01,
  quantile_cont(f02, 0.25) - 1.5 * (quantile_cont(f02, 0.75) - quantile_cont(f02, 0.25)) AS lo_f02,
  quantile_cont(f02, 0.75) + 1.5 * (quantile_cont(f02, 0.75) - quantile_cont(f02, 0.25)) AS hi_f02,
  quantile_cont(f03, 0.25) - 1.5 * (quantile_cont(f03, 0.75) - quantile_cont(f03, 0.25)) AS lo_f03,
  quantile_cont(f03, 0.75) + 1.5 * (quantile_cont(f03, 0.75) - quantile_cont(f03, 0.25)) AS hi_f03,
  quantile_cont(f04, 0.25) - 1.5 * (quantile_cont(f04, 0.75) - quantile_cont(f04, 0.25)) AS lo_f04,
  quantile_cont(f04, 0.75) + 1.5 * (quantile_cont(f04, 0.75) - quantile_cont(f04, 0.25)) AS hi_f04,
  quantile_cont(f05, 0.25) - 1.5 * (quantile_cont(f05, 0.75) - quantile_cont(f05, 0.25)) AS lo_f05,
  quantile_cont(f05, 0.75) + 1.5 * (quantile_cont(f05, 0.75) - quantile_cont(f05, 0.25)) AS hi_f05,
  quantile_cont(f06, 0.25) - 1.5 * (quantile_cont(f06, 0.75) - quantile_cont(f06, 0.25)) AS lo_f06,
  quantile_cont(f06, 0.75) + 1.5 * (quantile_cont(f06, 0.75) - quantile_cont(f06, 0.25)) AS hi_f06,
  quantile_cont(f07, 0.25) - 1.5 * (quantile_cont(f07, 0.75) - quantile_cont(f07, 0.25)) AS lo_f07,
  quantile_cont(f07, 0.75) + 1.5 * (quantile_cont(f07, 0.75) - quantile_cont(f07, 0.25)) AS hi_f07,
  quantile_cont(f08, 0.25) - 1.5 * (quantile_cont(f08, 0.75) - quantile_cont(f08, 0.25)) AS lo_f08,
  quantile_cont(f08, 0.75) + 1.5 * (quantile_cont(f08, 0.75) - quantile_cont(f08, 0.25)) AS hi_f08,
  quantile_cont(f09, 0.25) - 1.5 * (quantile_cont(f09, 0.75) - quantile_cont(f09, 0.25)) AS lo_f09,
  quantile_cont(f09, 0.75) + 1.5 * (quantile_cont(f09, 0.75) - quantile_cont(f09, 0.25)) AS hi_f09,
  quantile_cont(f10, 0.25) - 1.5 * (quantile_cont(f10, 0.75) - quantile_cont(f10, 0.25)) AS lo_f10,
  quantile_cont(f10, 0.75) + 1.5 * (quantile_cont(f10, 0.75) - quantile_cont(f10, 0.25)) AS hi_f10
  FROM m),
flag AS (SELECT sample_id, (coalesce(f01 < lo_f01 OR f01 > hi_f01, false) OR coalesce(f02 < lo_f02 OR f02 > hi_f02, false) OR coalesce(f03 < lo_f03 OR f03 > hi_f03, false) OR coalesce(f04 < lo_f04 OR f04 > hi_f04, false) OR coalesce(f05 < lo_f05 OR f05 > hi_f05, false) OR coalesce(f06 < lo_f06 OR f06 > hi_f06, false) OR coalesce(f07 < lo_f07 OR f07 > hi_f07, false) OR coalesce(f08 < lo_f08 OR f08 > hi_f08, false) OR coalesce(f09 < lo_f09 OR f09 > hi_f09, false) OR coalesce(f10 < lo_f10 OR f10 > hi_f10, false)) AS out FROM m, f),
t AS (SELECT count(*) FILTER (WHERE out) AS k, count(*) AS n FROM flag)
SELECT sample_id, t.k AS n_anomalies, round_even(100.0 * t.k / t.n, 2) AS pct FROM flag, t WHERE out ORDER BY sample_id LIMIT 50
