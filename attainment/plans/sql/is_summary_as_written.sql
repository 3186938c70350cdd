-- Literal reading: NULL results count, February 29 has no season, no limit for
-- SECONDARY_WS or for the 'LAKES' spelling, a NULL value blanks the exceedance count.
, literal_tagged AS (
    SELECT *, concat_ws('-', coalesce(AU, 'NA'), coalesce(season, 'NA'), coalesce(SiteType, 'NA'),
                        coalesce(ORW, 'NA')) AS bact_pairing
    FROM (
        SELECT *, CASE WHEN month_num = 2 AND day(CollectionDate) = 29 THEN NULL
                       WHEN gm_season = 'PRIMARY' AND SiteType = 'River/Stream' AND WS_SQMI < 10 THEN 'SECONDARY_WS'
                       ELSE gm_season END AS season
        FROM tagged_base
    )
),
literal_rows AS (
    SELECT *,
        CASE WHEN SiteType = 'River/Stream' AND ORW = 'N' AND season = 'PRIMARY' THEN 410.0
             WHEN SiteType = 'River/Stream' AND ORW = 'N' AND season = 'SECONDARY' THEN 2050.0
             WHEN SiteType = 'River/Stream' AND ORW = 'Y' AND season = 'PRIMARY' THEN 298.0
             WHEN SiteType = 'River/Stream' AND ORW = 'Y' AND season = 'SECONDARY' THEN 1490.0
             WHEN SiteType = 'Lake/Reservoir' AND season = 'PRIMARY' THEN 298.0
             WHEN SiteType = 'Lake/Reservoir' AND season = 'SECONDARY' THEN 1490.0
        END AS limit_value
    FROM literal_tagged
),
literal_counts AS (
    SELECT AU, season, SiteType, ORW, bact_spec_season, count(*) AS n
    FROM literal_rows GROUP BY AU, season, SiteType, ORW, bact_spec_season
),
literal_gated AS (
    SELECT r.* FROM literal_rows r
    WHERE EXISTS (SELECT 1 FROM literal_counts c
                  WHERE c.n >= 8 AND c.AU = r.AU AND c.bact_spec_season = r.bact_spec_season)
),
literal_summary AS (
    SELECT bact_pairing, count(*) AS n_sample,
           CASE WHEN any_value(limit_value) IS NULL OR count_if(ResultValue IS NULL) > 0 THEN NULL
                ELSE count_if(ResultValue > limit_value) END AS n_exceed
    FROM literal_gated GROUP BY bact_pairing
)
SELECT bact_pairing, n_sample, n_exceed, CAST(n_exceed AS DOUBLE) / n_sample AS exceed_rate,
       CASE WHEN CAST(n_exceed AS DOUBLE) / n_sample >= 0.25 THEN 'FAIL' ELSE 'ATTAIN' END AS ASSESSMENT
FROM literal_summary
