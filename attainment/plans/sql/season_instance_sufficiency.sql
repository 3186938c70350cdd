SELECT c.AU, c.bact_season AS Season, c.SiteType, c.ORW, c.bact_spec_season, c.n AS n_sample,
       EXISTS (SELECT 1 FROM is_instance_counts q
               WHERE q.n >= 8 AND q.AU = c.AU AND q.bact_spec_season = c.bact_spec_season) AS admitted,
       CAST(greatest(0, 8 - c.n) AS BIGINT) AS shortfall
FROM is_instance_counts c
