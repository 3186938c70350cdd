SELECT bact_pairing, count(*) AS n_sample FROM gm_rows
WHERE SiteType IS NOT NULL AND SiteType NOT IN ('LAKES', 'Lake/Reservoir') AND ORW IS NOT NULL AND ORW <> 'Y'
GROUP BY bact_pairing HAVING count(*) < 5
