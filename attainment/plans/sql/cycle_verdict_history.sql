SELECT AU, Season, SiteType, ORW, method, cycle_from, cycle AS cycle_to, assessment_from, ASSESSMENT AS assessment_to
FROM (
    SELECT *,
           lag(cycle) OVER (PARTITION BY AU, Season, SiteType, ORW, method ORDER BY cycle) AS cycle_from,
           lag(ASSESSMENT) OVER (PARTITION BY AU, Season, SiteType, ORW, method ORDER BY cycle) AS assessment_from
    FROM cycle_final
)
WHERE cycle_from IS NOT NULL AND assessment_from <> ASSESSMENT
