, limited AS (
    SELECT AU, SiteID, ID, SampleDate AS day, ResultValue, ResultValue > limit_value AS exceeds
    FROM (
        SELECT *,
            CASE WHEN season = 'SECONDARY_WS' THEN 2050.0
                 WHEN SiteType = 'River/Stream' AND ORW = 'N' THEN CASE season WHEN 'PRIMARY' THEN 410.0 ELSE 2050.0 END
                 WHEN SiteType = 'River/Stream' AND ORW = 'Y' OR SiteType IN ('Lake/Reservoir', 'LAKES')
                     THEN CASE season WHEN 'PRIMARY' THEN 298.0 ELSE 1490.0 END
            END AS limit_value
        FROM (SELECT *, CASE WHEN month(SampleDate) NOT BETWEEN 5 AND 9 THEN 'SECONDARY'
                             WHEN SiteType = 'River/Stream' AND WS_SQMI < 10 THEN 'SECONDARY_WS' ELSE 'PRIMARY' END AS season
              FROM extracted WHERE SampleDate IS NOT NULL AND ResultValue IS NOT NULL AND NOT isnan(ResultValue))
    )
    WHERE limit_value IS NOT NULL
),
gaps AS (
    SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY AU ORDER BY day) <= 30 THEN 0 ELSE 1 END AS opens FROM limited WHERE exceeds
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY AU ORDER BY day ROWS UNBOUNDED PRECEDING) AS episode FROM gaps)
SELECT AU, min(day) AS first_date, max(day) AS last_date, count(DISTINCT ID) AS n_exceed, count(DISTINCT SiteID) AS n_stations,
       max(ResultValue) AS peak_value
FROM numbered GROUP BY AU, episode
