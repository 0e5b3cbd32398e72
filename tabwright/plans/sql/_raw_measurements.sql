SELECT * REPLACE (
  CASE WHEN NOT isnan(f01) THEN f01 END AS f01, CASE WHEN NOT isnan(f02) THEN f02 END AS f02,
  CASE WHEN NOT isnan(f03) THEN f03 END AS f03, CASE WHEN NOT isnan(f04) THEN f04 END AS f04,
  CASE WHEN NOT isnan(f05) THEN f05 END AS f05, CASE WHEN NOT isnan(f06) THEN f06 END AS f06,
  CASE WHEN NOT isnan(f07) THEN f07 END AS f07, CASE WHEN NOT isnan(f08) THEN f08 END AS f08,
  CASE WHEN NOT isnan(f09) THEN f09 END AS f09, CASE WHEN NOT isnan(f10) THEN f10 END AS f10)
FROM measurements
