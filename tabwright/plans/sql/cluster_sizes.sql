WITH l AS (SELECT coalesce(grade, '-1') AS label FROM measurements),
c AS (SELECT label, count(*) AS n FROM l GROUP BY label)
SELECT label, n, (SELECT count(*) FROM c WHERE label <> '-1') AS n_clusters,
       coalesce((SELECT n FROM c WHERE label = '-1'), 0) AS n_noise FROM c
