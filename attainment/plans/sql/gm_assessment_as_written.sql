-- Literal reading: NULL results kept, only 'LAKES' or ORW 'Y' eligible, February 29 has
-- no season, the window width counts kept samples of every pairing, and the mean covers
-- that many rows of the row's own pairing; only primary-season windows get a verdict.
, literal_gm_rows AS (
    SELECT *, concat_ws('-', coalesce(AU, 'NA'), coalesce(season, 'NA'), coalesce(SiteType, 'NA'),
                        coalesce(ORW, 'NA')) AS bact_pairing
    FROM (SELECT *, CASE WHEN month_num = 2 AND day(CollectionDate) = 29 THEN NULL ELSE gm_season END AS season
          FROM tagged_base)
),
literal_gm_eligible AS (
    SELECT bact_pairing FROM literal_gm_rows WHERE SiteType = 'LAKES' OR ORW = 'Y'
    GROUP BY bact_pairing HAVING count(*) >= 5
),
literal_gm_lagged AS (
    SELECT r.*,
           row_number() OVER (PARTITION BY bact_pairing ORDER BY CollectionDate, ID) AS pos,
           date_diff('day', lag(CollectionDate, 4) OVER (PARTITION BY bact_pairing ORDER BY CollectionDate, ID),
                     CollectionDate) AS lag
    FROM literal_gm_rows r WHERE bact_pairing IN (SELECT bact_pairing FROM literal_gm_eligible)
),
literal_gm_span AS (
    SELECT * FROM literal_gm_lagged WHERE bact_pairing IN (SELECT bact_pairing FROM literal_gm_lagged WHERE lag <= 30)
),
literal_gm_width AS (
    SELECT s.bact_pairing, s.ID, s.pos, count(*) AS width
    FROM literal_gm_span s JOIN literal_gm_span o
      ON o.CollectionDate BETWEEN s.CollectionDate - 30 AND s.CollectionDate
    WHERE s.lag <= 30
    GROUP BY s.bact_pairing, s.ID, s.pos
),
literal_gm_means AS (
    SELECT w.bact_pairing, w.ID,
           CASE WHEN count_if(o.ResultValue = 0) > 0 THEN 0.0
                WHEN count_if(o.ResultValue > 0) > 0
                    THEN round(exp(sum(CASE WHEN o.ResultValue > 0 THEN ln(o.ResultValue) ELSE 0 END)
                                   / count_if(o.ResultValue > 0)), 6)
           END AS roll_geo
    FROM literal_gm_width w JOIN literal_gm_span o
      ON o.bact_pairing = w.bact_pairing AND o.pos BETWEEN w.pos - w.width + 1 AND w.pos
    WHERE w.pos >= w.width
    GROUP BY w.bact_pairing, w.ID
),
literal_gm_verdicts AS (
    SELECT s.bact_pairing,
           CASE WHEN m.roll_geo IS NULL OR s.season IS DISTINCT FROM 'PRIMARY' THEN NULL
                WHEN m.roll_geo >= 126.0 THEN 'FAIL' ELSE 'ATTAIN' END AS window_verdict
    FROM literal_gm_span s JOIN literal_gm_means m ON m.bact_pairing = s.bact_pairing AND m.ID = s.ID
)
SELECT bact_pairing, CASE WHEN count_if(window_verdict = 'FAIL') > 0 THEN 'FAIL' ELSE 'ATTAIN' END AS ASSESSMENT,
       'GM' AS method
FROM literal_gm_verdicts WHERE window_verdict IS NOT NULL GROUP BY bact_pairing
