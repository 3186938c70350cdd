-- Shared steps of the reference SQL (DuckDB dialect), written row by row
-- without the day-level decomposition the Spark jobs use.
-- Current results: the latest LoadedAt per ID.
current_results AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY ID ORDER BY LoadedAt DESC) AS _rn FROM merged_data
    ) WHERE _rn = 1
),
-- Sample date parsed from text: yyyy-M-d or yyyy/M/d (optional time of day), or yyyyMMdd.
dated_results AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(DateSampled, '(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?')
                THEN TRY_CAST(printf('%04d-%02d-%02d',
                    CAST(regexp_extract(DateSampled, '^(\d{4})-(\d{1,2})-(\d{1,2})', 1) AS INTEGER),
                    CAST(regexp_extract(DateSampled, '^(\d{4})-(\d{1,2})-(\d{1,2})', 2) AS INTEGER),
                    CAST(regexp_extract(DateSampled, '^(\d{4})-(\d{1,2})-(\d{1,2})', 3) AS INTEGER)) AS DATE)
            WHEN regexp_full_match(DateSampled, '(\d{4})/(\d{1,2})/(\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?')
                THEN TRY_CAST(printf('%04d-%02d-%02d',
                    CAST(regexp_extract(DateSampled, '^(\d{4})/(\d{1,2})/(\d{1,2})', 1) AS INTEGER),
                    CAST(regexp_extract(DateSampled, '^(\d{4})/(\d{1,2})/(\d{1,2})', 2) AS INTEGER),
                    CAST(regexp_extract(DateSampled, '^(\d{4})/(\d{1,2})/(\d{1,2})', 3) AS INTEGER)) AS DATE)
            WHEN regexp_full_match(DateSampled, '\d{8}')
                THEN TRY_CAST(substr(DateSampled, 1, 4) || '-' || substr(DateSampled, 5, 2) || '-' || substr(DateSampled, 7, 2) AS DATE)
        END AS SampleDate
    FROM current_results
),
site_types AS (SELECT DISTINCT StationID, StationType FROM merged_sites),
station_units AS (SELECT DISTINCT StationID, AU, WS_SQMI, ORW FROM au_information),
extracted AS (
    SELECT u.AU, r.StationID AS SiteID, s.StationType AS SiteType, r.DateSampled AS CollectionDate, r.Parameter,
           r.Result AS ResultValue, u.WS_SQMI, u.ORW, r.ID, r.Usability, r.SampleDate
    FROM dated_results r
    JOIN site_types s ON r.StationID = s.StationID
    JOIN station_units u ON r.StationID = u.StationID
    WHERE r.Usability = 'USE' AND r.Parameter = 'Escherichia coli'
),
period_rows AS (
    SELECT AU, SiteID, SiteType, SampleDate AS CollectionDate, Parameter,
           CASE WHEN isnan(ResultValue) THEN NULL ELSE ResultValue END AS ResultValue,
           WS_SQMI, ORW, ID, Usability
    FROM extracted
    WHERE SampleDate BETWEEN DATE '2018-04-01' AND DATE '2023-03-31'
),
tagged_base AS (
    SELECT *, month(CollectionDate) AS month_num,
           strftime(CollectionDate, '%b') || '-' || CAST(day(CollectionDate) AS VARCHAR) AS month_day,
           CASE WHEN month(CollectionDate) BETWEEN 5 AND 9 THEN 'PRIMARY' ELSE 'SECONDARY' END AS gm_season,
           CASE WHEN month(CollectionDate) BETWEEN 5 AND 9 THEN 'Primary' || CAST(year(CollectionDate) - 2018 + 1 AS VARCHAR)
                WHEN month(CollectionDate) < 5 THEN 'Secondary' || CAST(year(CollectionDate) - 2018 + 1 AS VARCHAR)
                ELSE 'Secondary' || CAST(year(CollectionDate) - 2018 + 2 AS VARCHAR) END AS bact_spec_season
    FROM period_rows
),
tagged AS (
    SELECT AU, SiteID, SiteType, CollectionDate, Parameter, ResultValue, WS_SQMI, ORW, ID, Usability,
           month_num, month_day, bact_season, bact_spec_season,
           concat_ws('-', coalesce(AU, 'NA'), bact_season, coalesce(SiteType, 'NA'), coalesce(ORW, 'NA')) AS bact_pairing
    FROM (
        SELECT *, CASE WHEN gm_season = 'PRIMARY' AND SiteType = 'River/Stream' AND WS_SQMI < 10 THEN 'SECONDARY_WS'
                       ELSE gm_season END AS bact_season
        FROM tagged_base
    )
),
-- Individual-sample limit of each row's pairing.
is_rows AS (
    SELECT *,
        CASE WHEN bact_season = 'SECONDARY_WS' THEN 2050.0
             WHEN SiteType = 'River/Stream' AND ORW = 'N' AND bact_season = 'PRIMARY' THEN 410.0
             WHEN SiteType = 'River/Stream' AND ORW = 'N' AND bact_season = 'SECONDARY' THEN 2050.0
             WHEN SiteType = 'River/Stream' AND ORW = 'Y' AND bact_season = 'PRIMARY' THEN 298.0
             WHEN SiteType = 'River/Stream' AND ORW = 'Y' AND bact_season = 'SECONDARY' THEN 1490.0
             WHEN SiteType IN ('Lake/Reservoir', 'LAKES') AND bact_season = 'PRIMARY' THEN 298.0
             WHEN SiteType IN ('Lake/Reservoir', 'LAKES') AND bact_season = 'SECONDARY' THEN 1490.0
        END AS limit_value
    FROM tagged WHERE ResultValue IS NOT NULL
),
is_instance_counts AS (
    SELECT AU, bact_season, SiteType, ORW, bact_spec_season, count(*) AS n
    FROM is_rows GROUP BY AU, bact_season, SiteType, ORW, bact_spec_season
),
is_gated AS (
    SELECT r.* FROM is_rows r
    WHERE EXISTS (SELECT 1 FROM is_instance_counts c
                  WHERE c.n >= 8 AND c.AU = r.AU AND c.bact_spec_season = r.bact_spec_season)
),
is_summary_rows AS (
    SELECT bact_pairing, AU, bact_season, SiteType, ORW, count(*) AS n_sample,
           CASE WHEN any_value(limit_value) IS NULL THEN NULL ELSE count_if(ResultValue > limit_value) END AS n_exceed,
           any_value(limit_value) AS limit_value
    FROM is_gated GROUP BY bact_pairing, AU, bact_season, SiteType, ORW
),
is_verdicts AS (
    SELECT *, CAST(n_exceed AS DOUBLE) / n_sample AS exceed_rate,
           CASE WHEN limit_value IS NULL THEN 'NOT_ASSESSED'
                WHEN CAST(n_exceed AS DOUBLE) / n_sample >= 0.25 THEN 'FAIL' ELSE 'ATTAIN' END AS ASSESSMENT
    FROM is_summary_rows
),
-- Geometric-mean samples: no small-watershed change, NULL results dropped.
gm_rows AS (
    SELECT AU, SiteID, SiteType, CollectionDate, Parameter, ResultValue, WS_SQMI, ORW, ID, Usability,
           month_num, month_day, gm_season AS bact_season,
           concat_ws('-', coalesce(AU, 'NA'), gm_season, coalesce(SiteType, 'NA'), coalesce(ORW, 'NA')) AS bact_pairing
    FROM tagged_base WHERE ResultValue IS NOT NULL
),
gm_eligible AS (
    SELECT bact_pairing, count(*) AS n_sample FROM gm_rows
    WHERE SiteType IN ('LAKES', 'Lake/Reservoir') OR ORW = 'Y'
    GROUP BY bact_pairing HAVING count(*) >= 5
),
gm_lagged AS (
    SELECT r.*, date_diff('day', lag(CollectionDate, 4) OVER (PARTITION BY bact_pairing ORDER BY CollectionDate, ID),
                          CollectionDate) AS lag
    FROM gm_rows r WHERE bact_pairing IN (SELECT bact_pairing FROM gm_eligible)
),
gm_span AS (
    SELECT * FROM gm_lagged WHERE bact_pairing IN (SELECT bact_pairing FROM gm_lagged WHERE lag <= 30)
),
gm_windowed AS (
    SELECT *,
        count(*) OVER w AS n_in_window,
        count_if(ResultValue = 0) OVER w AS w_zero,
        count_if(ResultValue > 0) OVER w AS w_pos,
        sum(CASE WHEN ResultValue > 0 THEN ln(ResultValue) ELSE 0 END) OVER w AS w_log
    FROM gm_span
    WINDOW w AS (PARTITION BY bact_pairing ORDER BY CollectionDate
                 RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW)
),
gm_rolled AS (
    SELECT *,
        CASE WHEN lag <= 30 THEN
            CASE WHEN w_zero > 0 THEN 0.0 WHEN w_pos > 0 THEN round(exp(w_log / w_pos), 6) END
        END AS roll_geo
    FROM gm_windowed
),
gm_verdicts AS (
    SELECT *,
        CASE WHEN roll_geo IS NULL THEN NULL
             WHEN roll_geo >= CASE WHEN bact_season = 'PRIMARY' THEN 126.0 ELSE 630.0 END THEN 'FAIL'
             ELSE 'ATTAIN' END AS window_verdict
    FROM gm_rolled
),
gm_pairing_verdicts AS (
    SELECT bact_pairing, AU, bact_season, SiteType, ORW,
           CASE WHEN count_if(window_verdict = 'FAIL') > 0 THEN 'FAIL' ELSE 'ATTAIN' END AS ASSESSMENT
    FROM gm_verdicts WHERE window_verdict IS NOT NULL
    GROUP BY bact_pairing, AU, bact_season, SiteType, ORW
),
final_rows AS (
    SELECT AU, bact_season AS Season, SiteType, ORW, ASSESSMENT, 'IS' AS method FROM is_verdicts
    UNION ALL
    SELECT AU, bact_season AS Season, SiteType, ORW, ASSESSMENT, 'GM' AS method FROM gm_pairing_verdicts
),
prior_units AS (
    SELECT DISTINCT upper(trim(AU)) AS unit FROM prior_listings
    WHERE lower(regexp_replace(trim(Pollutant), '\s+', ' ', 'g')) IN ('escherichia coli', 'e. coli')
),
listing_rows AS (
    SELECT *, '2022 Failure' AS QC_Type FROM final_rows WHERE ASSESSMENT = 'FAIL'
    UNION ALL
    SELECT *, 'AUs In 2020 List' AS QC_Type FROM final_rows WHERE upper(trim(AU)) IN (SELECT unit FROM prior_units)
),
-- Units reachable from each unit through shared stations.
unit_edges AS (
    SELECT DISTINCT a.AU AS src, b.AU AS dst FROM au_information a JOIN au_information b ON a.StationID = b.StationID
),
unit_reach(src, dst) AS (
    SELECT src, dst FROM unit_edges
    UNION
    SELECT r.src, e.dst FROM unit_reach r JOIN unit_edges e ON r.dst = e.src
),
-- Every assessment cycle at once: samples in each cycle's period, instances numbered
-- from the year the period starts.
cycle_rows AS (
    SELECT c.cycle, year(c.por_start) AS base_year, e.AU, e.SiteID, e.SiteType, e.SampleDate AS CollectionDate,
           CASE WHEN isnan(e.ResultValue) THEN NULL ELSE e.ResultValue END AS ResultValue, e.WS_SQMI, e.ORW, e.ID
    FROM extracted e JOIN assessment_cycles c ON e.SampleDate BETWEEN c.por_start AND c.por_end
),
cycle_tagged AS (
    SELECT *,
           CASE WHEN month(CollectionDate) BETWEEN 5 AND 9 THEN 'PRIMARY' ELSE 'SECONDARY' END AS gm_season,
           CASE WHEN month(CollectionDate) BETWEEN 5 AND 9 THEN 'Primary' || CAST(year(CollectionDate) - base_year + 1 AS VARCHAR)
                WHEN month(CollectionDate) < 5 THEN 'Secondary' || CAST(year(CollectionDate) - base_year + 1 AS VARCHAR)
                ELSE 'Secondary' || CAST(year(CollectionDate) - base_year + 2 AS VARCHAR) END AS spec
    FROM cycle_rows WHERE ResultValue IS NOT NULL
),
cycle_is_rows AS (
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
                         THEN 'SECONDARY_WS' ELSE gm_season END AS season FROM cycle_tagged)
),
cycle_is_counts AS (
    SELECT cycle, AU, season, SiteType, ORW, spec, count(*) AS n
    FROM cycle_is_rows GROUP BY cycle, AU, season, SiteType, ORW, spec
),
cycle_is_verdicts AS (
    SELECT cycle, AU, season, SiteType, ORW,
           CASE WHEN any_value(limit_value) IS NULL THEN 'NOT_ASSESSED'
                WHEN CAST(count_if(ResultValue > limit_value) AS DOUBLE) / count(*) >= 0.25 THEN 'FAIL'
                ELSE 'ATTAIN' END AS ASSESSMENT
    FROM cycle_is_rows r
    WHERE EXISTS (SELECT 1 FROM cycle_is_counts c
                  WHERE c.n >= 8 AND c.cycle = r.cycle AND c.AU = r.AU AND c.spec = r.spec)
    GROUP BY cycle, AU, season, SiteType, ORW
),
cycle_gm_rows AS (
    SELECT *, concat_ws('-', coalesce(AU, 'NA'), gm_season, coalesce(SiteType, 'NA'), coalesce(ORW, 'NA')) AS pairing
    FROM cycle_tagged
),
cycle_gm_eligible AS (
    SELECT cycle, pairing FROM cycle_gm_rows WHERE SiteType IN ('LAKES', 'Lake/Reservoir') OR ORW = 'Y'
    GROUP BY cycle, pairing HAVING count(*) >= 5
),
cycle_gm_lagged AS (
    SELECT r.*, date_diff('day', lag(CollectionDate, 4) OVER (PARTITION BY cycle, pairing ORDER BY CollectionDate, ID),
                          CollectionDate) AS lag
    FROM cycle_gm_rows r
    WHERE EXISTS (SELECT 1 FROM cycle_gm_eligible g WHERE g.cycle = r.cycle AND g.pairing = r.pairing)
),
cycle_gm_rolled AS (
    SELECT *,
        CASE WHEN lag <= 30 THEN
            CASE WHEN w_zero > 0 THEN 0.0 WHEN w_pos > 0 THEN round(exp(w_log / w_pos), 6) END
        END AS roll_geo
    FROM (
        SELECT *,
            count_if(ResultValue = 0) OVER w AS w_zero,
            count_if(ResultValue > 0) OVER w AS w_pos,
            sum(CASE WHEN ResultValue > 0 THEN ln(ResultValue) ELSE 0 END) OVER w AS w_log
        FROM cycle_gm_lagged
        WINDOW w AS (PARTITION BY cycle, pairing ORDER BY CollectionDate
                     RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW)
    )
),
cycle_gm_verdicts AS (
    SELECT cycle, AU, gm_season AS season, SiteType, ORW,
           CASE WHEN count_if(window_verdict = 'FAIL') > 0 THEN 'FAIL' ELSE 'ATTAIN' END AS ASSESSMENT
    FROM (SELECT *, CASE WHEN roll_geo IS NULL THEN NULL
                         WHEN roll_geo >= CASE WHEN gm_season = 'PRIMARY' THEN 126.0 ELSE 630.0 END THEN 'FAIL'
                         ELSE 'ATTAIN' END AS window_verdict
          FROM cycle_gm_rolled)
    WHERE window_verdict IS NOT NULL
    GROUP BY cycle, AU, gm_season, SiteType, ORW
),
cycle_final AS (
    SELECT cycle, AU, season AS Season, SiteType, ORW, ASSESSMENT, 'IS' AS method FROM cycle_is_verdicts
    UNION ALL
    SELECT cycle, AU, season AS Season, SiteType, ORW, ASSESSMENT, 'GM' AS method FROM cycle_gm_verdicts
)
