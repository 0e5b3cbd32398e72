WITH m AS {{raw_measurements}}
SELECT count(*) AS rows, 15 AS columns,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM m)) AS duplicate_rows,
  count(*) FILTER (WHERE sample_id IS NULL) + count(*) FILTER (WHERE batch_code IS NULL) + count(*) FILTER (WHERE lab IS NULL) + count(*) FILTER (WHERE measured_at IS NULL) + count(*) FILTER (WHERE f01 IS NULL) + count(*) FILTER (WHERE f02 IS NULL) + count(*) FILTER (WHERE f03 IS NULL) + count(*) FILTER (WHERE f04 IS NULL) + count(*) FILTER (WHERE f05 IS NULL) + count(*) FILTER (WHERE f06 IS NULL) + count(*) FILTER (WHERE f07 IS NULL) + count(*) FILTER (WHERE f08 IS NULL) + count(*) FILTER (WHERE f09 IS NULL) + count(*) FILTER (WHERE f10 IS NULL) + count(*) FILTER (WHERE grade IS NULL) AS missing_cells,
  11 AS numeric_columns, 4 AS categorical_columns
FROM m
