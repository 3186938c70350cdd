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
weekly AS (
    SELECT DISTINCT AU, regexp_extract(AU, '^[^_]*_[^_]*_') AS area, SiteID, date_trunc('week', day) AS week, exceeds FROM limited WHERE AU LIKE '%\_%\_%' ESCAPE '\'
),
pair_weeks AS (
    SELECT p.au_1, p.au_2, w.week, bool_or(w.AU = p.au_1) AS seen_1, bool_or(w.AU = p.au_2) AS seen_2,
           bool_or(w.AU = p.au_1 AND w.exceeds) AS x1, bool_or(w.AU = p.au_2 AND w.exceeds) AS x2
    FROM (SELECT DISTINCT a.AU AS au_1, b.AU AS au_2 FROM weekly a JOIN weekly b ON a.area = b.area AND a.AU < b.AU) p
    JOIN weekly w ON w.AU IN (p.au_1, p.au_2)
    WHERE NOT EXISTS (SELECT 1 FROM au_information s JOIN au_information t ON s.StationID = t.StationID
                      WHERE s.AU = p.au_1 AND t.AU = p.au_2 AND s.StationID = w.SiteID)
    GROUP BY p.au_1, p.au_2, w.week
)
SELECT au_1, au_2, count(*) AS n_weeks, count_if(x1) AS n_exceed_1, count_if(x2) AS n_exceed_2, count_if(x1 AND x2) AS n_exceed_both,
       count_if(x1) * count_if(x2) / count(*) AS expected_both
FROM pair_weeks WHERE seen_1 AND seen_2 GROUP BY au_1, au_2
