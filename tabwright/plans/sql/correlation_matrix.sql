WITH m AS {{raw_measurements}}
SELECT 'f01' AS col_a, 'f01' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f01 IS NOT NULL AND f01 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f01 IS NOT NULL THEN f01 END) > 0
        AND var_pop(CASE WHEN f01 IS NOT NULL THEN f01 END) > 0 THEN 1.0 END AS r,
  count(*) FILTER (WHERE f01 IS NOT NULL AND f01 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f01' AS col_a, 'f02' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f01 IS NOT NULL AND f02 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f02 IS NOT NULL THEN f01 END) > 0
        AND var_pop(CASE WHEN f01 IS NOT NULL THEN f02 END) > 0 THEN greatest(-1.0, least(1.0, corr(f02, f01))) END AS r,
  count(*) FILTER (WHERE f01 IS NOT NULL AND f02 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f01' AS col_a, 'f03' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f01 IS NOT NULL AND f03 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f03 IS NOT NULL THEN f01 END) > 0
        AND var_pop(CASE WHEN f01 IS NOT NULL THEN f03 END) > 0 THEN greatest(-1.0, least(1.0, corr(f03, f01))) END AS r,
  count(*) FILTER (WHERE f01 IS NOT NULL AND f03 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f01' AS col_a, 'f04' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f01 IS NOT NULL AND f04 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f04 IS NOT NULL THEN f01 END) > 0
        AND var_pop(CASE WHEN f01 IS NOT NULL THEN f04 END) > 0 THEN greatest(-1.0, least(1.0, corr(f04, f01))) END AS r,
  count(*) FILTER (WHERE f01 IS NOT NULL AND f04 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f01' AS col_a, 'f05' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f01 IS NOT NULL AND f05 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f05 IS NOT NULL THEN f01 END) > 0
        AND var_pop(CASE WHEN f01 IS NOT NULL THEN f05 END) > 0 THEN greatest(-1.0, least(1.0, corr(f05, f01))) END AS r,
  count(*) FILTER (WHERE f01 IS NOT NULL AND f05 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f01' AS col_a, 'f06' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f01 IS NOT NULL AND f06 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f06 IS NOT NULL THEN f01 END) > 0
        AND var_pop(CASE WHEN f01 IS NOT NULL THEN f06 END) > 0 THEN greatest(-1.0, least(1.0, corr(f06, f01))) END AS r,
  count(*) FILTER (WHERE f01 IS NOT NULL AND f06 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f01' AS col_a, 'f07' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f01 IS NOT NULL AND f07 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f07 IS NOT NULL THEN f01 END) > 0
        AND var_pop(CASE WHEN f01 IS NOT NULL THEN f07 END) > 0 THEN greatest(-1.0, least(1.0, corr(f07, f01))) END AS r,
  count(*) FILTER (WHERE f01 IS NOT NULL AND f07 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f01' AS col_a, 'f08' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f01 IS NOT NULL AND f08 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f08 IS NOT NULL THEN f01 END) > 0
        AND var_pop(CASE WHEN f01 IS NOT NULL THEN f08 END) > 0 THEN greatest(-1.0, least(1.0, corr(f08, f01))) END AS r,
  count(*) FILTER (WHERE f01 IS NOT NULL AND f08 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f01' AS col_a, 'f09' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f01 IS NOT NULL AND f09 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f09 IS NOT NULL THEN f01 END) > 0
        AND var_pop(CASE WHEN f01 IS NOT NULL THEN f09 END) > 0 THEN greatest(-1.0, least(1.0, corr(f09, f01))) END AS r,
  count(*) FILTER (WHERE f01 IS NOT NULL AND f09 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f01' AS col_a, 'f10' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f01 IS NOT NULL AND f10 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f10 IS NOT NULL THEN f01 END) > 0
        AND var_pop(CASE WHEN f01 IS NOT NULL THEN f10 END) > 0 THEN greatest(-1.0, least(1.0, corr(f10, f01))) END AS r,
  count(*) FILTER (WHERE f01 IS NOT NULL AND f10 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f02' AS col_a, 'f01' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f02 IS NOT NULL AND f01 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f01 IS NOT NULL THEN f02 END) > 0
        AND var_pop(CASE WHEN f02 IS NOT NULL THEN f01 END) > 0 THEN greatest(-1.0, least(1.0, corr(f01, f02))) END AS r,
  count(*) FILTER (WHERE f02 IS NOT NULL AND f01 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f02' AS col_a, 'f02' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f02 IS NOT NULL AND f02 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f02 IS NOT NULL THEN f02 END) > 0
        AND var_pop(CASE WHEN f02 IS NOT NULL THEN f02 END) > 0 THEN 1.0 END AS r,
  count(*) FILTER (WHERE f02 IS NOT NULL AND f02 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f02' AS col_a, 'f03' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f02 IS NOT NULL AND f03 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f03 IS NOT NULL THEN f02 END) > 0
        AND var_pop(CASE WHEN f02 IS NOT NULL THEN f03 END) > 0 THEN greatest(-1.0, least(1.0, corr(f03, f02))) END AS r,
  count(*) FILTER (WHERE f02 IS NOT NULL AND f03 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f02' AS col_a, 'f04' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f02 IS NOT NULL AND f04 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f04 IS NOT NULL THEN f02 END) > 0
        AND var_pop(CASE WHEN f02 IS NOT NULL THEN f04 END) > 0 THEN greatest(-1.0, least(1.0, corr(f04, f02))) END AS r,
  count(*) FILTER (WHERE f02 IS NOT NULL AND f04 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f02' AS col_a, 'f05' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f02 IS NOT NULL AND f05 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f05 IS NOT NULL THEN f02 END) > 0
        AND var_pop(CASE WHEN f02 IS NOT NULL THEN f05 END) > 0 THEN greatest(-1.0, least(1.0, corr(f05, f02))) END AS r,
  count(*) FILTER (WHERE f02 IS NOT NULL AND f05 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f02' AS col_a, 'f06' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f02 IS NOT NULL AND f06 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f06 IS NOT NULL THEN f02 END) > 0
        AND var_pop(CASE WHEN f02 IS NOT NULL THEN f06 END) > 0 THEN greatest(-1.0, least(1.0, corr(f06, f02))) END AS r,
  count(*) FILTER (WHERE f02 IS NOT NULL AND f06 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f02' AS col_a, 'f07' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f02 IS NOT NULL AND f07 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f07 IS NOT NULL THEN f02 END) > 0
        AND var_pop(CASE WHEN f02 IS NOT NULL THEN f07 END) > 0 THEN greatest(-1.0, least(1.0, corr(f07, f02))) END AS r,
  count(*) FILTER (WHERE f02 IS NOT NULL AND f07 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f02' AS col_a, 'f08' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f02 IS NOT NULL AND f08 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f08 IS NOT NULL THEN f02 END) > 0
        AND var_pop(CASE WHEN f02 IS NOT NULL THEN f08 END) > 0 THEN greatest(-1.0, least(1.0, corr(f08, f02))) END AS r,
  count(*) FILTER (WHERE f02 IS NOT NULL AND f08 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f02' AS col_a, 'f09' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f02 IS NOT NULL AND f09 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f09 IS NOT NULL THEN f02 END) > 0
        AND var_pop(CASE WHEN f02 IS NOT NULL THEN f09 END) > 0 THEN greatest(-1.0, least(1.0, corr(f09, f02))) END AS r,
  count(*) FILTER (WHERE f02 IS NOT NULL AND f09 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f02' AS col_a, 'f10' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f02 IS NOT NULL AND f10 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f10 IS NOT NULL THEN f02 END) > 0
        AND var_pop(CASE WHEN f02 IS NOT NULL THEN f10 END) > 0 THEN greatest(-1.0, least(1.0, corr(f10, f02))) END AS r,
  count(*) FILTER (WHERE f02 IS NOT NULL AND f10 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f03' AS col_a, 'f01' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f03 IS NOT NULL AND f01 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f01 IS NOT NULL THEN f03 END) > 0
        AND var_pop(CASE WHEN f03 IS NOT NULL THEN f01 END) > 0 THEN greatest(-1.0, least(1.0, corr(f01, f03))) END AS r,
  count(*) FILTER (WHERE f03 IS NOT NULL AND f01 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f03' AS col_a, 'f02' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f03 IS NOT NULL AND f02 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f02 IS NOT NULL THEN f03 END) > 0
        AND var_pop(CASE WHEN f03 IS NOT NULL THEN f02 END) > 0 THEN greatest(-1.0, least(1.0, corr(f02, f03))) END AS r,
  count(*) FILTER (WHERE f03 IS NOT NULL AND f02 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f03' AS col_a, 'f03' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f03 IS NOT NULL AND f03 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f03 IS NOT NULL THEN f03 END) > 0
        AND var_pop(CASE WHEN f03 IS NOT NULL THEN f03 END) > 0 THEN 1.0 END AS r,
  count(*) FILTER (WHERE f03 IS NOT NULL AND f03 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f03' AS col_a, 'f04' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f03 IS NOT NULL AND f04 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f04 IS NOT NULL THEN f03 END) > 0
        AND var_pop(CASE WHEN f03 IS NOT NULL THEN f04 END) > 0 THEN greatest(-1.0, least(1.0, corr(f04, f03))) END AS r,
  count(*) FILTER (WHERE f03 IS NOT NULL AND f04 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f03' AS col_a, 'f05' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f03 IS NOT NULL AND f05 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f05 IS NOT NULL THEN f03 END) > 0
        AND var_pop(CASE WHEN f03 IS NOT NULL THEN f05 END) > 0 THEN greatest(-1.0, least(1.0, corr(f05, f03))) END AS r,
  count(*) FILTER (WHERE f03 IS NOT NULL AND f05 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f03' AS col_a, 'f06' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f03 IS NOT NULL AND f06 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f06 IS NOT NULL THEN f03 END) > 0
        AND var_pop(CASE WHEN f03 IS NOT NULL THEN f06 END) > 0 THEN greatest(-1.0, least(1.0, corr(f06, f03))) END AS r,
  count(*) FILTER (WHERE f03 IS NOT NULL AND f06 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f03' AS col_a, 'f07' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f03 IS NOT NULL AND f07 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f07 IS NOT NULL THEN f03 END) > 0
        AND var_pop(CASE WHEN f03 IS NOT NULL THEN f07 END) > 0 THEN greatest(-1.0, least(1.0, corr(f07, f03))) END AS r,
  count(*) FILTER (WHERE f03 IS NOT NULL AND f07 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f03' AS col_a, 'f08' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f03 IS NOT NULL AND f08 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f08 IS NOT NULL THEN f03 END) > 0
        AND var_pop(CASE WHEN f03 IS NOT NULL THEN f08 END) > 0 THEN greatest(-1.0, least(1.0, corr(f08, f03))) END AS r,
  count(*) FILTER (WHERE f03 IS NOT NULL AND f08 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f03' AS col_a, 'f09' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f03 IS NOT NULL AND f09 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f09 IS NOT NULL THEN f03 END) > 0
        AND var_pop(CASE WHEN f03 IS NOT NULL THEN f09 END) > 0 THEN greatest(-1.0, least(1.0, corr(f09, f03))) END AS r,
  count(*) FILTER (WHERE f03 IS NOT NULL AND f09 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f03' AS col_a, 'f10' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f03 IS NOT NULL AND f10 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f10 IS NOT NULL THEN f03 END) > 0
        AND var_pop(CASE WHEN f03 IS NOT NULL THEN f10 END) > 0 THEN greatest(-1.0, least(1.0, corr(f10, f03))) END AS r,
  count(*) FILTER (WHERE f03 IS NOT NULL AND f10 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f04' AS col_a, 'f01' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f04 IS NOT NULL AND f01 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f01 IS NOT NULL THEN f04 END) > 0
        AND var_pop(CASE WHEN f04 IS NOT NULL THEN f01 END) > 0 THEN greatest(-1.0, least(1.0, corr(f01, f04))) END AS r,
  count(*) FILTER (WHERE f04 IS NOT NULL AND f01 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f04' AS col_a, 'f02' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f04 IS NOT NULL AND f02 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f02 IS NOT NULL THEN f04 END) > 0
        AND var_pop(CASE WHEN f04 IS NOT NULL THEN f02 END) > 0 THEN greatest(-1.0, least(1.0, corr(f02, f04))) END AS r,
  count(*) FILTER (WHERE f04 IS NOT NULL AND f02 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f04' AS col_a, 'f03' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f04 IS NOT NULL AND f03 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f03 IS NOT NULL THEN f04 END) > 0
        AND var_pop(CASE WHEN f04 IS NOT NULL THEN f03 END) > 0 THEN greatest(-1.0, least(1.0, corr(f03, f04))) END AS r,
  count(*) FILTER (WHERE f04 IS NOT NULL AND f03 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f04' AS col_a, 'f04' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f04 IS NOT NULL AND f04 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f04 IS NOT NULL THEN f04 END) > 0
        AND var_pop(CASE WHEN f04 IS NOT NULL THEN f04 END) > 0 THEN 1.0 END AS r,
  count(*) FILTER (WHERE f04 IS NOT NULL AND f04 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f04' AS col_a, 'f05' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f04 IS NOT NULL AND f05 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f05 IS NOT NULL THEN f04 END) > 0
        AND var_pop(CASE WHEN f04 IS NOT NULL THEN f05 END) > 0 THEN greatest(-1.0, least(1.0, corr(f05, f04))) END AS r,
  count(*) FILTER (WHERE f04 IS NOT NULL AND f05 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f04' AS col_a, 'f06' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f04 IS NOT NULL AND f06 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f06 IS NOT NULL THEN f04 END) > 0
        AND var_pop(CASE WHEN f04 IS NOT NULL THEN f06 END) > 0 THEN greatest(-1.0, least(1.0, corr(f06, f04))) END AS r,
  count(*) FILTER (WHERE f04 IS NOT NULL AND f06 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f04' AS col_a, 'f07' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f04 IS NOT NULL AND f07 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f07 IS NOT NULL THEN f04 END) > 0
        AND var_pop(CASE WHEN f04 IS NOT NULL THEN f07 END) > 0 THEN greatest(-1.0, least(1.0, corr(f07, f04))) END AS r,
  count(*) FILTER (WHERE f04 IS NOT NULL AND f07 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f04' AS col_a, 'f08' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f04 IS NOT NULL AND f08 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f08 IS NOT NULL THEN f04 END) > 0
        AND var_pop(CASE WHEN f04 IS NOT NULL THEN f08 END) > 0 THEN greatest(-1.0, least(1.0, corr(f08, f04))) END AS r,
  count(*) FILTER (WHERE f04 IS NOT NULL AND f08 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f04' AS col_a, 'f09' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f04 IS NOT NULL AND f09 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f09 IS NOT NULL THEN f04 END) > 0
        AND var_pop(CASE WHEN f04 IS NOT NULL THEN f09 END) > 0 THEN greatest(-1.0, least(1.0, corr(f09, f04))) END AS r,
  count(*) FILTER (WHERE f04 IS NOT NULL AND f09 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f04' AS col_a, 'f10' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f04 IS NOT NULL AND f10 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f10 IS NOT NULL THEN f04 END) > 0
        AND var_pop(CASE WHEN f04 IS NOT NULL THEN f10 END) > 0 THEN greatest(-1.0, least(1.0, corr(f10, f04))) END AS r,
  count(*) FILTER (WHERE f04 IS NOT NULL AND f10 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f05' AS col_a, 'f01' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f05 IS NOT NULL AND f01 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f01 IS NOT NULL THEN f05 END) > 0
        AND var_pop(CASE WHEN f05 IS NOT NULL THEN f01 END) > 0 THEN greatest(-1.0, least(1.0, corr(f01, f05))) END AS r,
  count(*) FILTER (WHERE f05 IS NOT NULL AND f01 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f05' AS col_a, 'f02' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f05 IS NOT NULL AND f02 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f02 IS NOT NULL THEN f05 END) > 0
        AND var_pop(CASE WHEN f05 IS NOT NULL THEN f02 END) > 0 THEN greatest(-1.0, least(1.0, corr(f02, f05))) END AS r,
  count(*) FILTER (WHERE f05 IS NOT NULL AND f02 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f05' AS col_a, 'f03' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f05 IS NOT NULL AND f03 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f03 IS NOT NULL THEN f05 END) > 0
        AND var_pop(CASE WHEN f05 IS NOT NULL THEN f03 END) > 0 THEN greatest(-1.0, least(1.0, corr(f03, f05))) END AS r,
  count(*) FILTER (WHERE f05 IS NOT NULL AND f03 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f05' AS col_a, 'f04' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f05 IS NOT NULL AND f04 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f04 IS NOT NULL THEN f05 END) > 0
        AND var_pop(CASE WHEN f05 IS NOT NULL THEN f04 END) > 0 THEN greatest(-1.0, least(1.0, corr(f04, f05))) END AS r,
  count(*) FILTER (WHERE f05 IS NOT NULL AND f04 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f05' AS col_a, 'f05' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f05 IS NOT NULL AND f05 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f05 IS NOT NULL THEN f05 END) > 0
        AND var_pop(CASE WHEN f05 IS NOT NULL THEN f05 END) > 0 THEN 1.0 END AS r,
  count(*) FILTER (WHERE f05 IS NOT NULL AND f05 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f05' AS col_a, 'f06' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f05 IS NOT NULL AND f06 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f06 IS NOT NULL THEN f05 END) > 0
        AND var_pop(CASE WHEN f05 IS NOT NULL THEN f06 END) > 0 THEN greatest(-1.0, least(1.0, corr(f06, f05))) END AS r,
  count(*) FILTER (WHERE f05 IS NOT NULL AND f06 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f05' AS col_a, 'f07' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f05 IS NOT NULL AND f07 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f07 IS NOT NULL THEN f05 END) > 0
        AND var_pop(CASE WHEN f05 IS NOT NULL THEN f07 END) > 0 THEN greatest(-1.0, least(1.0, corr(f07, f05))) END AS r,
  count(*) FILTER (WHERE f05 IS NOT NULL AND f07 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f05' AS col_a, 'f08' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f05 IS NOT NULL AND f08 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f08 IS NOT NULL THEN f05 END) > 0
        AND var_pop(CASE WHEN f05 IS NOT NULL THEN f08 END) > 0 THEN greatest(-1.0, least(1.0, corr(f08, f05))) END AS r,
  count(*) FILTER (WHERE f05 IS NOT NULL AND f08 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f05' AS col_a, 'f09' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f05 IS NOT NULL AND f09 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f09 IS NOT NULL THEN f05 END) > 0
        AND var_pop(CASE WHEN f05 IS NOT NULL THEN f09 END) > 0 THEN greatest(-1.0, least(1.0, corr(f09, f05))) END AS r,
  count(*) FILTER (WHERE f05 IS NOT NULL AND f09 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f05' AS col_a, 'f10' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f05 IS NOT NULL AND f10 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f10 IS NOT NULL THEN f05 END) > 0
        AND var_pop(CASE WHEN f05 IS NOT NULL THEN f10 END) > 0 THEN greatest(-1.0, least(1.0, corr(f10, f05))) END AS r,
  count(*) FILTER (WHERE f05 IS NOT NULL AND f10 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f06' AS col_a, 'f01' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f06 IS NOT NULL AND f01 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f01 IS NOT NULL THEN f06 END) > 0
        AND var_pop(CASE WHEN f06 IS NOT NULL THEN f01 END) > 0 THEN greatest(-1.0, least(1.0, corr(f01, f06))) END AS r,
  count(*) FILTER (WHERE f06 IS NOT NULL AND f01 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f06' AS col_a, 'f02' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f06 IS NOT NULL AND f02 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f02 IS NOT NULL THEN f06 END) > 0
        AND var_pop(CASE WHEN f06 IS NOT NULL THEN f02 END) > 0 THEN greatest(-1.0, least(1.0, corr(f02, f06))) END AS r,
  count(*) FILTER (WHERE f06 IS NOT NULL AND f02 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f06' AS col_a, 'f03' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f06 IS NOT NULL AND f03 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f03 IS NOT NULL THEN f06 END) > 0
        AND var_pop(CASE WHEN f06 IS NOT NULL THEN f03 END) > 0 THEN greatest(-1.0, least(1.0, corr(f03, f06))) END AS r,
  count(*) FILTER (WHERE f06 IS NOT NULL AND f03 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f06' AS col_a, 'f04' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f06 IS NOT NULL AND f04 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f04 IS NOT NULL THEN f06 END) > 0
        AND var_pop(CASE WHEN f06 IS NOT NULL THEN f04 END) > 0 THEN greatest(-1.0, least(1.0, corr(f04, f06))) END AS r,
  count(*) FILTER (WHERE f06 IS NOT NULL AND f04 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f06' AS col_a, 'f05' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f06 IS NOT NULL AND f05 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f05 IS NOT NULL THEN f06 END) > 0
        AND var_pop(CASE WHEN f06 IS NOT NULL THEN f05 END) > 0 THEN greatest(-1.0, least(1.0, corr(f05, f06))) END AS r,
  count(*) FILTER (WHERE f06 IS NOT NULL AND f05 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f06' AS col_a, 'f06' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f06 IS NOT NULL AND f06 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f06 IS NOT NULL THEN f06 END) > 0
        AND var_pop(CASE WHEN f06 IS NOT NULL THEN f06 END) > 0 THEN 1.0 END AS r,
  count(*) FILTER (WHERE f06 IS NOT NULL AND f06 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f06' AS col_a, 'f07' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f06 IS NOT NULL AND f07 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f07 IS NOT NULL THEN f06 END) > 0
        AND var_pop(CASE WHEN f06 IS NOT NULL THEN f07 END) > 0 THEN greatest(-1.0, least(1.0, corr(f07, f06))) END AS r,
  count(*) FILTER (WHERE f06 IS NOT NULL AND f07 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f06' AS col_a, 'f08' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f06 IS NOT NULL AND f08 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f08 IS NOT NULL THEN f06 END) > 0
        AND var_pop(CASE WHEN f06 IS NOT NULL THEN f08 END) > 0 THEN greatest(-1.0, least(1.0, corr(f08, f06))) END AS r,
  count(*) FILTER (WHERE f06 IS NOT NULL AND f08 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f06' AS col_a, 'f09' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f06 IS NOT NULL AND f09 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f09 IS NOT NULL THEN f06 END) > 0
        AND var_pop(CASE WHEN f06 IS NOT NULL THEN f09 END) > 0 THEN greatest(-1.0, least(1.0, corr(f09, f06))) END AS r,
  count(*) FILTER (WHERE f06 IS NOT NULL AND f09 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f06' AS col_a, 'f10' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f06 IS NOT NULL AND f10 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f10 IS NOT NULL THEN f06 END) > 0
        AND var_pop(CASE WHEN f06 IS NOT NULL THEN f10 END) > 0 THEN greatest(-1.0, least(1.0, corr(f10, f06))) END AS r,
  count(*) FILTER (WHERE f06 IS NOT NULL AND f10 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f07' AS col_a, 'f01' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f07 IS NOT NULL AND f01 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f01 IS NOT NULL THEN f07 END) > 0
        AND var_pop(CASE WHEN f07 IS NOT NULL THEN f01 END) > 0 THEN greatest(-1.0, least(1.0, corr(f01, f07))) END AS r,
  count(*) FILTER (WHERE f07 IS NOT NULL AND f01 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f07' AS col_a, 'f02' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f07 IS NOT NULL AND f02 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f02 IS NOT NULL THEN f07 END) > 0
        AND var_pop(CASE WHEN f07 IS NOT NULL THEN f02 END) > 0 THEN greatest(-1.0, least(1.0, corr(f02, f07))) END AS r,
  count(*) FILTER (WHERE f07 IS NOT NULL AND f02 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f07' AS col_a, 'f03' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f07 IS NOT NULL AND f03 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f03 IS NOT NULL THEN f07 END) > 0
        AND var_pop(CASE WHEN f07 IS NOT NULL THEN f03 END) > 0 THEN greatest(-1.0, least(1.0, corr(f03, f07))) END AS r,
  count(*) FILTER (WHERE f07 IS NOT NULL AND f03 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f07' AS col_a, 'f04' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f07 IS NOT NULL AND f04 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f04 IS NOT NULL THEN f07 END) > 0
        AND var_pop(CASE WHEN f07 IS NOT NULL THEN f04 END) > 0 THEN greatest(-1.0, least(1.0, corr(f04, f07))) END AS r,
  count(*) FILTER (WHERE f07 IS NOT NULL AND f04 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f07' AS col_a, 'f05' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f07 IS NOT NULL AND f05 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f05 IS NOT NULL THEN f07 END) > 0
        AND var_pop(CASE WHEN f07 IS NOT NULL THEN f05 END) > 0 THEN greatest(-1.0, least(1.0, corr(f05, f07))) END AS r,
  count(*) FILTER (WHERE f07 IS NOT NULL AND f05 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f07' AS col_a, 'f06' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f07 IS NOT NULL AND f06 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f06 IS NOT NULL THEN f07 END) > 0
        AND var_pop(CASE WHEN f07 IS NOT NULL THEN f06 END) > 0 THEN greatest(-1.0, least(1.0, corr(f06, f07))) END AS r,
  count(*) FILTER (WHERE f07 IS NOT NULL AND f06 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f07' AS col_a, 'f07' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f07 IS NOT NULL AND f07 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f07 IS NOT NULL THEN f07 END) > 0
        AND var_pop(CASE WHEN f07 IS NOT NULL THEN f07 END) > 0 THEN 1.0 END AS r,
  count(*) FILTER (WHERE f07 IS NOT NULL AND f07 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f07' AS col_a, 'f08' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f07 IS NOT NULL AND f08 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f08 IS NOT NULL THEN f07 END) > 0
        AND var_pop(CASE WHEN f07 IS NOT NULL THEN f08 END) > 0 THEN greatest(-1.0, least(1.0, corr(f08, f07))) END AS r,
  count(*) FILTER (WHERE f07 IS NOT NULL AND f08 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f07' AS col_a, 'f09' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f07 IS NOT NULL AND f09 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f09 IS NOT NULL THEN f07 END) > 0
        AND var_pop(CASE WHEN f07 IS NOT NULL THEN f09 END) > 0 THEN greatest(-1.0, least(1.0, corr(f09, f07))) END AS r,
  count(*) FILTER (WHERE f07 IS NOT NULL AND f09 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f07' AS col_a, 'f10' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f07 IS NOT NULL AND f10 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f10 IS NOT NULL THEN f07 END) > 0
        AND var_pop(CASE WHEN f07 IS NOT NULL THEN f10 END) > 0 THEN greatest(-1.0, least(1.0, corr(f10, f07))) END AS r,
  count(*) FILTER (WHERE f07 IS NOT NULL AND f10 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f08' AS col_a, 'f01' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f08 IS NOT NULL AND f01 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f01 IS NOT NULL THEN f08 END) > 0
        AND var_pop(CASE WHEN f08 IS NOT NULL THEN f01 END) > 0 THEN greatest(-1.0, least(1.0, corr(f01, f08))) END AS r,
  count(*) FILTER (WHERE f08 IS NOT NULL AND f01 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f08' AS col_a, 'f02' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f08 IS NOT NULL AND f02 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f02 IS NOT NULL THEN f08 END) > 0
        AND var_pop(CASE WHEN f08 IS NOT NULL THEN f02 END) > 0 THEN greatest(-1.0, least(1.0, corr(f02, f08))) END AS r,
  count(*) FILTER (WHERE f08 IS NOT NULL AND f02 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f08' AS col_a, 'f03' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f08 IS NOT NULL AND f03 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f03 IS NOT NULL THEN f08 END) > 0
        AND var_pop(CASE WHEN f08 IS NOT NULL THEN f03 END) > 0 THEN greatest(-1.0, least(1.0, corr(f03, f08))) END AS r,
  count(*) FILTER (WHERE f08 IS NOT NULL AND f03 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f08' AS col_a, 'f04' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f08 IS NOT NULL AND f04 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f04 IS NOT NULL THEN f08 END) > 0
        AND var_pop(CASE WHEN f08 IS NOT NULL THEN f04 END) > 0 THEN greatest(-1.0, least(1.0, corr(f04, f08))) END AS r,
  count(*) FILTER (WHERE f08 IS NOT NULL AND f04 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f08' AS col_a, 'f05' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f08 IS NOT NULL AND f05 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f05 IS NOT NULL THEN f08 END) > 0
        AND var_pop(CASE WHEN f08 IS NOT NULL THEN f05 END) > 0 THEN greatest(-1.0, least(1.0, corr(f05, f08))) END AS r,
  count(*) FILTER (WHERE f08 IS NOT NULL AND f05 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f08' AS col_a, 'f06' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f08 IS NOT NULL AND f06 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f06 IS NOT NULL THEN f08 END) > 0
        AND var_pop(CASE WHEN f08 IS NOT NULL THEN f06 END) > 0 THEN greatest(-1.0, least(1.0, corr(f06, f08))) END AS r,
  count(*) FILTER (WHERE f08 IS NOT NULL AND f06 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f08' AS col_a, 'f07' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f08 IS NOT NULL AND f07 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f07 IS NOT NULL THEN f08 END) > 0
        AND var_pop(CASE WHEN f08 IS NOT NULL THEN f07 END) > 0 THEN greatest(-1.0, least(1.0, corr(f07, f08))) END AS r,
  count(*) FILTER (WHERE f08 IS NOT NULL AND f07 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f08' AS col_a, 'f08' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f08 IS NOT NULL AND f08 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f08 IS NOT NULL THEN f08 END) > 0
        AND var_pop(CASE WHEN f08 IS NOT NULL THEN f08 END) > 0 THEN 1.0 END AS r,
  count(*) FILTER (WHERE f08 IS NOT NULL AND f08 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f08' AS col_a, 'f09' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f08 IS NOT NULL AND f09 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f09 IS NOT NULL THEN f08 END) > 0
        AND var_pop(CASE WHEN f08 IS NOT NULL THEN f09 END) > 0 THEN greatest(-1.0, least(1.0, corr(f09, f08))) END AS r,
  count(*) FILTER (WHERE f08 IS NOT NULL AND f09 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f08' AS col_a, 'f10' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f08 IS NOT NULL AND f10 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f10 IS NOT NULL THEN f08 END) > 0
        AND var_pop(CASE WHEN f08 IS NOT NULL THEN f10 END) > 0 THEN greatest(-1.0, least(1.0, corr(f10, f08))) END AS r,
  count(*) FILTER (WHERE f08 IS NOT NULL AND f10 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f09' AS col_a, 'f01' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f09 IS NOT NULL AND f01 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f01 IS NOT NULL THEN f09 END) > 0
        AND var_pop(CASE WHEN f09 IS NOT NULL THEN f01 END) > 0 THEN greatest(-1.0, least(1.0, corr(f01, f09))) END AS r,
  count(*) FILTER (WHERE f09 IS NOT NULL AND f01 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f09' AS col_a, 'f02' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f09 IS NOT NULL AND f02 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f02 IS NOT NULL THEN f09 END) > 0
        AND var_pop(CASE WHEN f09 IS NOT NULL THEN f02 END) > 0 THEN greatest(-1.0, least(1.0, corr(f02, f09))) END AS r,
  count(*) FILTER (WHERE f09 IS NOT NULL AND f02 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f09' AS col_a, 'f03' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f09 IS NOT NULL AND f03 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f03 IS NOT NULL THEN f09 END) > 0
        AND var_pop(CASE WHEN f09 IS NOT NULL THEN f03 END) > 0 THEN greatest(-1.0, least(1.0, corr(f03, f09))) END AS r,
  count(*) FILTER (WHERE f09 IS NOT NULL AND f03 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f09' AS col_a, 'f04' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f09 IS NOT NULL AND f04 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f04 IS NOT NULL THEN f09 END) > 0
        AND var_pop(CASE WHEN f09 IS NOT NULL THEN f04 END) > 0 THEN greatest(-1.0, least(1.0, corr(f04, f09))) END AS r,
  count(*) FILTER (WHERE f09 IS NOT NULL AND f04 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f09' AS col_a, 'f05' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f09 IS NOT NULL AND f05 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f05 IS NOT NULL THEN f09 END) > 0
        AND var_pop(CASE WHEN f09 IS NOT NULL THEN f05 END) > 0 THEN greatest(-1.0, least(1.0, corr(f05, f09))) END AS r,
  count(*) FILTER (WHERE f09 IS NOT NULL AND f05 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f09' AS col_a, 'f06' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f09 IS NOT NULL AND f06 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f06 IS NOT NULL THEN f09 END) > 0
        AND var_pop(CASE WHEN f09 IS NOT NULL THEN f06 END) > 0 THEN greatest(-1.0, least(1.0, corr(f06, f09))) END AS r,
  count(*) FILTER (WHERE f09 IS NOT NULL AND f06 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f09' AS col_a, 'f07' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f09 IS NOT NULL AND f07 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f07 IS NOT NULL THEN f09 END) > 0
        AND var_pop(CASE WHEN f09 IS NOT NULL THEN f07 END) > 0 THEN greatest(-1.0, least(1.0, corr(f07, f09))) END AS r,
  count(*) FILTER (WHERE f09 IS NOT NULL AND f07 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f09' AS col_a, 'f08' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f09 IS NOT NULL AND f08 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f08 IS NOT NULL THEN f09 END) > 0
        AND var_pop(CASE WHEN f09 IS NOT NULL THEN f08 END) > 0 THEN greatest(-1.0, least(1.0, corr(f08, f09))) END AS r,
  count(*) FILTER (WHERE f09 IS NOT NULL AND f08 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f09' AS col_a, 'f09' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f09 IS NOT NULL AND f09 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f09 IS NOT NULL THEN f09 END) > 0
        AND var_pop(CASE WHEN f09 IS NOT NULL THEN f09 END) > 0 THEN 1.0 END AS r,
  count(*) FILTER (WHERE f09 IS NOT NULL AND f09 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f09' AS col_a, 'f10' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f09 IS NOT NULL AND f10 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f10 IS NOT NULL THEN f09 END) > 0
        AND var_pop(CASE WHEN f09 IS NOT NULL THEN f10 END) > 0 THEN greatest(-1.0, least(1.0, corr(f10, f09))) END AS r,
  count(*) FILTER (WHERE f09 IS NOT NULL AND f10 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f10' AS col_a, 'f01' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f10 IS NOT NULL AND f01 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f01 IS NOT NULL THEN f10 END) > 0
        AND var_pop(CASE WHEN f10 IS NOT NULL THEN f01 END) > 0 THEN greatest(-1.0, least(1.0, corr(f01, f10))) END AS r,
  count(*) FILTER (WHERE f10 IS NOT NULL AND f01 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f10' AS col_a, 'f02' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f10 IS NOT NULL AND f02 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f02 IS NOT NULL THEN f10 END) > 0
        AND var_pop(CASE WHEN f10 IS NOT NULL THEN f02 END) > 0 THEN greatest(-1.0, least(1.0, corr(f02, f10))) END AS r,
  count(*) FILTER (WHERE f10 IS NOT NULL AND f02 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f10' AS col_a, 'f03' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f10 IS NOT NULL AND f03 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f03 IS NOT NULL THEN f10 END) > 0
        AND var_pop(CASE WHEN f10 IS NOT NULL THEN f03 END) > 0 THEN greatest(-1.0, least(1.0, corr(f03, f10))) END AS r,
  count(*) FILTER (WHERE f10 IS NOT NULL AND f03 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f10' AS col_a, 'f04' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f10 IS NOT NULL AND f04 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f04 IS NOT NULL THEN f10 END) > 0
        AND var_pop(CASE WHEN f10 IS NOT NULL THEN f04 END) > 0 THEN greatest(-1.0, least(1.0, corr(f04, f10))) END AS r,
  count(*) FILTER (WHERE f10 IS NOT NULL AND f04 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f10' AS col_a, 'f05' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f10 IS NOT NULL AND f05 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f05 IS NOT NULL THEN f10 END) > 0
        AND var_pop(CASE WHEN f10 IS NOT NULL THEN f05 END) > 0 THEN greatest(-1.0, least(1.0, corr(f05, f10))) END AS r,
  count(*) FILTER (WHERE f10 IS NOT NULL AND f05 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f10' AS col_a, 'f06' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f10 IS NOT NULL AND f06 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f06 IS NOT NULL THEN f10 END) > 0
        AND var_pop(CASE WHEN f10 IS NOT NULL THEN f06 END) > 0 THEN greatest(-1.0, least(1.0, corr(f06, f10))) END AS r,
  count(*) FILTER (WHERE f10 IS NOT NULL AND f06 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f10' AS col_a, 'f07' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f10 IS NOT NULL AND f07 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f07 IS NOT NULL THEN f10 END) > 0
        AND var_pop(CASE WHEN f10 IS NOT NULL THEN f07 END) > 0 THEN greatest(-1.0, least(1.0, corr(f07, f10))) END AS r,
  count(*) FILTER (WHERE f10 IS NOT NULL AND f07 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f10' AS col_a, 'f08' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f10 IS NOT NULL AND f08 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f08 IS NOT NULL THEN f10 END) > 0
        AND var_pop(CASE WHEN f10 IS NOT NULL THEN f08 END) > 0 THEN greatest(-1.0, least(1.0, corr(f08, f10))) END AS r,
  count(*) FILTER (WHERE f10 IS NOT NULL AND f08 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f10' AS col_a, 'f09' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f10 IS NOT NULL AND f09 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f09 IS NOT NULL THEN f10 END) > 0
        AND var_pop(CASE WHEN f10 IS NOT NULL THEN f09 END) > 0 THEN greatest(-1.0, least(1.0, corr(f09, f10))) END AS r,
  count(*) FILTER (WHERE f10 IS NOT NULL AND f09 IS NOT NULL) AS n FROM m
UNION ALL
SELECT 'f10' AS col_a, 'f10' AS col_b,
  CASE WHEN count(*) FILTER (WHERE f10 IS NOT NULL AND f10 IS NOT NULL) >= 2 AND var_pop(CASE WHEN f10 IS NOT NULL THEN f10 END) > 0
        AND var_pop(CASE WHEN f10 IS NOT NULL THEN f10 END) > 0 THEN 1.0 END AS r,
  count(*) FILTER (WHERE f10 IS NOT NULL AND f10 IS NOT NULL) AS n FROM m
