SELECT c.AU, c.bact_season AS Season, c.SiteType, c.ORW, sum(c.n) AS n_sample, max(c.n) AS max_per_instance
FROM is_instance_counts c
WHERE NOT EXISTS (
    SELECT 1 FROM is_gated g
    WHERE g.AU = c.AU AND g.bact_season = c.bact_season
      AND g.SiteType IS NOT DISTINCT FROM c.SiteType AND g.ORW IS NOT DISTINCT FROM c.ORW
)
GROUP BY c.AU, c.bact_season, c.SiteType, c.ORW
