WITH m AS {{raw_measurements}},
p AS (
SELECT 0 AS ia, 1 AS ib, 'sample_id' AS col_a, 'f01' AS col_b, corr(CAST(f01 AS DOUBLE), CAST(sample_id AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 0 AS ia, 2 AS ib, 'sample_id' AS col_a, 'f02' AS col_b, corr(CAST(f02 AS DOUBLE), CAST(sample_id AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 0 AS ia, 3 AS ib, 'sample_id' AS col_a, 'f03' AS col_b, corr(CAST(f03 AS DOUBLE), CAST(sample_id AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 0 AS ia, 4 AS ib, 'sample_id' AS col_a, 'f04' AS col_b, corr(CAST(f04 AS DOUBLE), CAST(sample_id AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 0 AS ia, 5 AS ib, 'sample_id' AS col_a, 'f05' AS col_b, corr(CAST(f05 AS DOUBLE), CAST(sample_id AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 0 AS ia, 6 AS ib, 'sample_id' AS col_a, 'f06' AS col_b, corr(CAST(f06 AS DOUBLE), CAST(sample_id AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 0 AS ia, 7 AS ib, 'sample_id' AS col_a, 'f07' AS col_b, corr(CAST(f07 AS DOUBLE), CAST(sample_id AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 0 AS ia, 8 AS ib, 'sample_id' AS col_a, 'f08' AS col_b, corr(CAST(f08 AS DOUBLE), CAST(sample_id AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 0 AS ia, 9 AS ib, 'sample_id' AS col_a, 'f09' AS col_b, corr(CAST(f09 AS DOUBLE), CAST(sample_id AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 0 AS ia, 10 AS ib, 'sample_id' AS col_a, 'f10' AS col_b, corr(CAST(f10 AS DOUBLE), CAST(sample_id AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 1 AS ia, 2 AS ib, 'f01' AS col_a, 'f02' AS col_b, corr(CAST(f02 AS DOUBLE), CAST(f01 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 1 AS ia, 3 AS ib, 'f01' AS col_a, 'f03' AS col_b, corr(CAST(f03 AS DOUBLE), CAST(f01 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 1 AS ia, 4 AS ib, 'f01' AS col_a, 'f04' AS col_b, corr(CAST(f04 AS DOUBLE), CAST(f01 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 1 AS ia, 5 AS ib, 'f01' AS col_a, 'f05' AS col_b, corr(CAST(f05 AS DOUBLE), CAST(f01 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 1 AS ia, 6 AS ib, 'f01' AS col_a, 'f06' AS col_b, corr(CAST(f06 AS DOUBLE), CAST(f01 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 1 AS ia, 7 AS ib, 'f01' AS col_a, 'f07' AS col_b, corr(CAST(f07 AS DOUBLE), CAST(f01 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 1 AS ia, 8 AS ib, 'f01' AS col_a, 'f08' AS col_b, corr(CAST(f08 AS DOUBLE), CAST(f01 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 1 AS ia, 9 AS ib, 'f01' AS col_a, 'f09' AS col_b, corr(CAST(f09 AS DOUBLE), CAST(f01 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 1 AS ia, 10 AS ib, 'f01' AS col_a, 'f10' AS col_b, corr(CAST(f10 AS DOUBLE), CAST(f01 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 2 AS ia, 3 AS ib, 'f02' AS col_a, 'f03' AS col_b, corr(CAST(f03 AS DOUBLE), CAST(f02 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 2 AS ia, 4 AS ib, 'f02' AS col_a, 'f04' AS col_b, corr(CAST(f04 AS DOUBLE), CAST(f02 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 2 AS ia, 5 AS ib, 'f02' AS col_a, 'f05' AS col_b, corr(CAST(f05 AS DOUBLE), CAST(f02 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 2 AS ia, 6 AS ib, 'f02' AS col_a, 'f06' AS col_b, corr(CAST(f06 AS DOUBLE), CAST(f02 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 2 AS ia, 7 AS ib, 'f02' AS col_a, 'f07' AS col_b, corr(CAST(f07 AS DOUBLE), CAST(f02 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 2 AS ia, 8 AS ib, 'f02' AS col_a, 'f08' AS col_b, corr(CAST(f08 AS DOUBLE), CAST(f02 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 2 AS ia, 9 AS ib, 'f02' AS col_a, 'f09' AS col_b, corr(CAST(f09 AS DOUBLE), CAST(f02 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 2 AS ia, 10 AS ib, 'f02' AS col_a, 'f10' AS col_b, corr(CAST(f10 AS DOUBLE), CAST(f02 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 3 AS ia, 4 AS ib, 'f03' AS col_a, 'f04' AS col_b, corr(CAST(f04 AS DOUBLE), CAST(f03 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 3 AS ia, 5 AS ib, 'f03' AS col_a, 'f05' AS col_b, corr(CAST(f05 AS DOUBLE), CAST(f03 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 3 AS ia, 6 AS ib, 'f03' AS col_a, 'f06' AS col_b, corr(CAST(f06 AS DOUBLE), CAST(f03 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 3 AS ia, 7 AS ib, 'f03' AS col_a, 'f07' AS col_b, corr(CAST(f07 AS DOUBLE), CAST(f03 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 3 AS ia, 8 AS ib, 'f03' AS col_a, 'f08' AS col_b, corr(CAST(f08 AS DOUBLE), CAST(f03 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 3 AS ia, 9 AS ib, 'f03' AS col_a, 'f09' AS col_b, corr(CAST(f09 AS DOUBLE), CAST(f03 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 3 AS ia, 10 AS ib, 'f03' AS col_a, 'f10' AS col_b, corr(CAST(f10 AS DOUBLE), CAST(f03 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 4 AS ia, 5 AS ib, 'f04' AS col_a, 'f05' AS col_b, corr(CAST(f05 AS DOUBLE), CAST(f04 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 4 AS ia, 6 AS ib, 'f04' AS col_a, 'f06' AS col_b, corr(CAST(f06 AS DOUBLE), CAST(f04 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 4 AS ia, 7 AS ib, 'f04' AS col_a, 'f07' AS col_b, corr(CAST(f07 AS DOUBLE), CAST(f04 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 4 AS ia, 8 AS ib, 'f04' AS col_a, 'f08' AS col_b, corr(CAST(f08 AS DOUBLE), CAST(f04 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 4 AS ia, 9 AS ib, 'f04' AS col_a, 'f09' AS col_b, corr(CAST(f09 AS DOUBLE), CAST(f04 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 4 AS ia, 10 AS ib, 'f04' AS col_a, 'f10' AS col_b, corr(CAST(f10 AS DOUBLE), CAST(f04 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 5 AS ia, 6 AS ib, 'f05' AS col_a, 'f06' AS col_b, corr(CAST(f06 AS DOUBLE), CAST(f05 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 5 AS ia, 7 AS ib, 'f05' AS col_a, 'f07' AS col_b, corr(CAST(f07 AS DOUBLE), CAST(f05 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 5 AS ia, 8 AS ib, 'f05' AS col_a, 'f08' AS col_b, corr(CAST(f08 AS DOUBLE), CAST(f05 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 5 AS ia, 9 AS ib, 'f05' AS col_a, 'f09' AS col_b, corr(CAST(f09 AS DOUBLE), CAST(f05 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 5 AS ia, 10 AS ib, 'f05' AS col_a, 'f10' AS col_b, corr(CAST(f10 AS DOUBLE), CAST(f05 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 6 AS ia, 7 AS ib, 'f06' AS col_a, 'f07' AS col_b, corr(CAST(f07 AS DOUBLE), CAST(f06 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 6 AS ia, 8 AS ib, 'f06' AS col_a, 'f08' AS col_b, corr(CAST(f08 AS DOUBLE), CAST(f06 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 6 AS ia, 9 AS ib, 'f06' AS col_a, 'f09' AS col_b, corr(CAST(f09 AS DOUBLE), CAST(f06 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 6 AS ia, 10 AS ib, 'f06' AS col_a, 'f10' AS col_b, corr(CAST(f10 AS DOUBLE), CAST(f06 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 7 AS ia, 8 AS ib, 'f07' AS col_a, 'f08' AS col_b, corr(CAST(f08 AS DOUBLE), CAST(f07 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 7 AS ia, 9 AS ib, 'f07' AS col_a, 'f09' AS col_b, corr(CAST(f09 AS DOUBLE), CAST(f07 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 7 AS ia, 10 AS ib, 'f07' AS col_a, 'f10' AS col_b, corr(CAST(f10 AS DOUBLE), CAST(f07 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 8 AS ia, 9 AS ib, 'f08' AS col_a, 'f09' AS col_b, corr(CAST(f09 AS DOUBLE), CAST(f08 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 8 AS ia, 10 AS ib, 'f08' AS col_a, 'f10' AS col_b, corr(CAST(f10 AS DOUBLE), CAST(f08 AS DOUBLE)) AS r FROM m
UNION ALL
SELECT 9 AS ia, 10 AS ib, 'f09' AS col_a, 'f10' AS col_b, corr(CAST(f10 AS DOUBLE), CAST(f09 AS DOUBLE)) AS r FROM m
)
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, ia, ib) AS INTEGER) AS rank, col_a, col_b, r
FROM p WHERE r IS NOT NULL AND NOT isnan(r) ORDER BY rank LIMIT 10
