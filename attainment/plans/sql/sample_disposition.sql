, used_individual AS (
    SELECT ID, bool_or(limit_value IS NOT NULL) AS limited FROM is_gated GROUP BY ID
),
used_rolling AS (
    SELECT DISTINCT r.ID FROM gm_rows r
    WHERE EXISTS (SELECT 1 FROM gm_verdicts v WHERE v.bact_pairing = r.bact_pairing AND v.window_verdict IS NOT NULL
                  AND date_diff('day', r.CollectionDate, v.CollectionDate) BETWEEN 0 AND 30)
),
traced AS (
    SELECT r.*, i.limited, coalesce(i.limited, FALSE) AS used_is, g.ID IS NOT NULL AS used_gm
    FROM dated_results r LEFT JOIN used_individual i ON r.ID = i.ID LEFT JOIN used_rolling g ON r.ID = g.ID
)
SELECT ID,
       CASE WHEN Parameter IS DISTINCT FROM 'Escherichia coli' THEN 'OTHER_PARAMETER'
            WHEN Usability IS DISTINCT FROM 'USE' THEN 'NOT_USABLE'
            WHEN StationID NOT IN (SELECT StationID FROM merged_sites) THEN 'NO_SITE'
            WHEN StationID NOT IN (SELECT StationID FROM au_information) THEN 'NO_UNIT'
            WHEN SampleDate IS NULL THEN 'BAD_DATE'
            WHEN SampleDate NOT BETWEEN DATE '2018-04-01' AND DATE '2023-03-31' THEN 'OUTSIDE_PERIOD'
            WHEN Result IS NULL OR isnan(Result) THEN 'NO_VALUE'
            WHEN used_is OR used_gm THEN 'ASSESSED'
            WHEN limited IS NOT NULL THEN 'NO_LIMIT'
            ELSE 'TOO_FEW_SAMPLES' END AS disposition,
       used_is, used_gm
FROM traced
