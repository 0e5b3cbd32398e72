WITH c AS {{cleaned_applications}},
s AS (SELECT (SELECT channel FROM c WHERE channel IS NOT NULL GROUP BY channel ORDER BY count(*) DESC, channel COLLATE "binary" LIMIT 1) AS ch,
             (SELECT employer_sector FROM c WHERE employer_sector IS NOT NULL GROUP BY employer_sector ORDER BY count(*) DESC, employer_sector COLLATE "binary" LIMIT 1) AS sec)
SELECT application_id, coalesce(employment, 'missing') AS employment, coalesce(channel, s.ch) AS channel,
       coalesce(employer_sector, s.sec) AS employer_sector
FROM new_applications, s
