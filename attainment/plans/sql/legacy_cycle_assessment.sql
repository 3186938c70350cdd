-- The legacy positional table: month-first dates, QC-failed units removed, rows
-- without a date or value dropped, no period filter, instances by calendar year.
, legacy_rows AS (
    SELECT * FROM (
        SELECT AUID AS AU, SiteID, SiteType, ORW_Status AS ORW, WS_SQMI, RecordID,
               CASE WHEN isnan(ResultValue) THEN NULL ELSE ResultValue END AS ResultValue,
               CASE WHEN regexp_full_match(DateCollected, '(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})') THEN TRY_CAST(printf('%04d-%02d-%02d',
                   CASE WHEN length(regexp_extract(DateCollected, '/(\d+)$', 1)) = 4
                        THEN CAST(regexp_extract(DateCollected, '/(\d+)$', 1) AS INTEGER)
                        WHEN CAST(regexp_extract(DateCollected, '/(\d+)$', 1) AS INTEGER) <= 68
                        THEN 2000 + CAST(regexp_extract(DateCollected, '/(\d+)$', 1) AS INTEGER)
                        ELSE 1900 + CAST(regexp_extract(DateCollected, '/(\d+)$', 1) AS INTEGER) END,
                   CAST(regexp_extract(DateCollected, '^(\d+)/', 1) AS INTEGER),
                   CAST(regexp_extract(DateCollected, '^\d+/(\d+)/', 1) AS INTEGER)) AS DATE) END AS CollectionDate
        FROM bact_data_legacy
    )
    WHERE CollectionDate IS NOT NULL AND ResultValue IS NOT NULL
      AND AU NOT IN (SELECT split_part(Pollutant_Pairs, '-', 1) FROM qc_failures
                     WHERE split_part(Pollutant_Pairs, '-', 2) = 'E. coli')
),
legacy_tagged AS (
    SELECT *,
           CASE WHEN month(CollectionDate) BETWEEN 5 AND 9 THEN 'PRIMARY' ELSE 'SECONDARY' END AS gm_season,
           CASE WHEN month(CollectionDate) BETWEEN 5 AND 9 THEN 'Primary' || CAST(year(CollectionDate) AS VARCHAR)
                WHEN month(CollectionDate) < 5 THEN 'Secondary' || CAST(year(CollectionDate) AS VARCHAR)
                ELSE 'Secondary' || CAST(year(CollectionDate) + 1 AS VARCHAR) END AS spec
    FROM legacy_rows
),
legacy_is_rows AS (
    SELECT *,
        CASE WHEN season = 'SECONDARY_WS' THEN 2050.0
             WHEN SiteType = 'River/Stream' AND ORW = 'N' AND season = 'PRIMARY' THEN 410.0
             WHEN SiteType = 'River/Stream' AND ORW = 'N' AND season = 'SECONDARY' THEN 2050.0
             WHEN SiteType = 'River/Stream' AND ORW = 'Y' AND season = 'PRIMARY' THEN 298.0
             WHEN SiteType = 'River/Stream' AND ORW = 'Y' AND season = 'SECONDARY' THEN 1490.0
             WHEN SiteType IN ('Lake/Reservoir', 'LAKES') AND season = 'PRIMARY' THEN 298.0
             WHEN SiteType IN ('Lake/Reservoir', 'LAKES') AND season = 'SECONDARY' THEN 1490.0
        END AS limit_value
    FROM (SELECT *, CASE WHEN gm_season = 'PRIMARY' AND SiteType = 'River/Stream' AND WS_SQMI < 10
                         THEN 'SECONDARY_WS' ELSE gm_season END AS season FROM legacy_tagged)
),
legacy_is_counts AS (
    SELECT AU, season, SiteType, ORW, spec, count(*) AS n FROM legacy_is_rows GROUP BY AU, season, SiteType, ORW, spec
),
legacy_is_verdicts AS (
    SELECT AU, season, SiteType, ORW,
           CASE WHEN any_value(limit_value) IS NULL THEN 'NOT_ASSESSED'
                WHEN CAST(count_if(ResultValue > limit_value) AS DOUBLE) / count(*) >= 0.25 THEN 'FAIL'
                ELSE 'ATTAIN' END AS ASSESSMENT
    FROM legacy_is_rows r
    WHERE EXISTS (SELECT 1 FROM legacy_is_counts c WHERE c.n >= 8 AND c.AU = r.AU AND c.spec = r.spec)
    GROUP BY AU, season, SiteType, ORW
),
legacy_gm_rows AS (
    SELECT *, concat_ws('-', coalesce(AU, 'NA'), gm_season, coalesce(SiteType, 'NA'), coalesce(ORW, 'NA')) AS pairing
    FROM legacy_tagged
),
legacy_gm_lagged AS (
    SELECT r.*, date_diff('day', lag(CollectionDate, 4) OVER (
               PARTITION BY pairing ORDER BY CollectionDate, RecordID NULLS LAST, ResultValue), CollectionDate) AS lag
    FROM legacy_gm_rows r
    WHERE pairing IN (SELECT pairing FROM legacy_gm_rows WHERE SiteType IN ('LAKES', 'Lake/Reservoir') OR ORW = 'Y'
                      GROUP BY pairing HAVING count(*) >= 5)
),
legacy_gm_rolled AS (
    SELECT *,
        CASE WHEN lag <= 30 THEN
            CASE WHEN w_zero > 0 THEN 0.0 WHEN w_pos > 0 THEN round(exp(w_log / w_pos), 6) END
        END AS roll_geo
    FROM (
        SELECT *,
            count_if(ResultValue = 0) OVER w AS w_zero,
            count_if(ResultValue > 0) OVER w AS w_pos,
            sum(CASE WHEN ResultValue > 0 THEN ln(ResultValue) ELSE 0 END) OVER w AS w_log
        FROM legacy_gm_lagged
        WINDOW w AS (PARTITION BY pairing ORDER BY CollectionDate RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW)
    )
),
legacy_gm_verdicts AS (
    SELECT AU, gm_season AS season, SiteType, ORW,
           CASE WHEN count_if(window_verdict = 'FAIL') > 0 THEN 'FAIL' ELSE 'ATTAIN' END AS ASSESSMENT
    FROM (SELECT *, CASE WHEN roll_geo IS NULL THEN NULL
                         WHEN roll_geo >= CASE WHEN gm_season = 'PRIMARY' THEN 126.0 ELSE 630.0 END THEN 'FAIL'
                         ELSE 'ATTAIN' END AS window_verdict
          FROM legacy_gm_rolled)
    WHERE window_verdict IS NOT NULL
    GROUP BY AU, gm_season, SiteType, ORW
)
SELECT AU, season AS Season, SiteType, ORW, ASSESSMENT, 'IS' AS method FROM legacy_is_verdicts
UNION ALL
SELECT AU, season AS Season, SiteType, ORW, ASSESSMENT, 'GM' AS method FROM legacy_gm_verdicts
