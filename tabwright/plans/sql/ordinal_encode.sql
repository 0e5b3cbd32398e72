WITH c AS {{cleaned_applications}},
lv AS (SELECT v, row_number() OVER (ORDER BY v COLLATE "binary") - 1 AS code FROM (SELECT DISTINCT employer_sector AS v FROM c WHERE employer_sector IS NOT NULL))
SELECT application_id, CASE WHEN employer_sector IS NULL THEN NULL ELSE CAST(coalesce(lv.code, -1) AS DOUBLE) END AS employer_sector_code
FROM new_applications n LEFT JOIN lv ON lv.v = n.employer_sector
