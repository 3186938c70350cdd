SELECT bact_pairing, count(*) AS n_sample,
       CASE WHEN any_value(limit_value) IS NULL THEN NULL ELSE count_if(ResultValue > limit_value) END AS n_exceed,
       CASE WHEN any_value(limit_value) IS NULL THEN NULL
            ELSE CAST(count_if(ResultValue > limit_value) AS DOUBLE) / count(*) END AS exceed_rate,
       CASE WHEN any_value(limit_value) IS NULL THEN 'NOT_ASSESSED'
            WHEN CAST(count_if(ResultValue > limit_value) AS DOUBLE) / count(*) >= 0.25 THEN 'FAIL'
            ELSE 'ATTAIN' END AS ASSESSMENT
FROM (
    SELECT r.* FROM is_rows r
    JOIN is_instance_counts c
      ON c.n >= 8 AND c.AU = r.AU AND c.bact_season = r.bact_season AND c.bact_spec_season = r.bact_spec_season
     AND c.SiteType IS NOT DISTINCT FROM r.SiteType AND c.ORW IS NOT DISTINCT FROM r.ORW
)
GROUP BY bact_pairing
