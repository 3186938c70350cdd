SELECT concat_ws(',', CASE WHEN grouping(AU) = 0 THEN 'AU' END, CASE WHEN grouping(Season) = 0 THEN 'Season' END,
                 CASE WHEN grouping(SiteType) = 0 THEN 'SiteType' END, CASE WHEN grouping(year) = 0 THEN 'year' END) AS total_by,
       AU, Season, SiteType, year, count(DISTINCT unit) AS n_units, count(DISTINCT ID) AS n_sample,
       count(DISTINCT CASE WHEN ResultValue > limit_value THEN ID END) AS n_exceed
FROM (SELECT AU, AU AS unit, bact_season AS Season, SiteType, year(CollectionDate) AS year, ID, ResultValue, limit_value FROM is_gated)
GROUP BY CUBE (AU, Season, SiteType, year) HAVING count(*) > 0
