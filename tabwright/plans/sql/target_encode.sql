WITH c AS (SELECT employer_sector AS v, CASE WHEN defaulted = 'yes' THEN 1.0 ELSE 0.0 END AS y FROM {{cleaned_applications}} x),
g AS (SELECT avg(y) AS m, var_pop(y) AS var FROM c),
l AS (SELECT v, count(*) AS n, avg(y) AS mc, var_pop(y) AS vc FROM c GROUP BY v),
e AS (SELECT v, CASE WHEN n * g.var + vc = 0 THEN 1.0 ELSE n * g.var / (n * g.var + vc) END AS lam, mc FROM l, g)
SELECT application_id, coalesce(e.lam * e.mc + (1 - e.lam) * g.m, g.m) AS employer_sector_te
FROM new_applications n CROSS JOIN g LEFT JOIN e ON e.v IS NOT DISTINCT FROM n.employer_sector
