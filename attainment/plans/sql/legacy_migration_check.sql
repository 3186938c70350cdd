, old_samples AS (
    SELECT SiteID, day, ResultValue AS value, count(*) AS n FROM (
        SELECT SiteID, ResultValue, TRY_CAST(printf('%04d-%02d-%02d',
            CASE WHEN length(p[3]) = 4 THEN CAST(p[3] AS INTEGER)
                 WHEN CAST(p[3] AS INTEGER) <= 68 THEN 2000 + CAST(p[3] AS INTEGER)
                 ELSE 1900 + CAST(p[3] AS INTEGER) END,
            CAST(p[1] AS INTEGER), CAST(p[2] AS INTEGER)) AS DATE) AS day
        FROM (SELECT *, string_split(DateCollected, '/') AS p FROM (SELECT DISTINCT * FROM bact_data_legacy)
              WHERE regexp_full_match(DateCollected, '\d{1,2}/\d{1,2}/(\d{4}|\d{2})'))
    ) WHERE day IS NOT NULL AND ResultValue IS NOT NULL AND NOT isnan(ResultValue) GROUP BY ALL
),
new_samples AS (
    SELECT StationID AS SiteID, SampleDate AS day, Result AS value, count(*) AS n FROM dated_results
    WHERE lower(regexp_replace(trim(Parameter), '\s+', ' ', 'g')) IN ('escherichia coli', 'e. coli')
      AND SampleDate IS NOT NULL AND Result IS NOT NULL AND NOT isnan(Result) GROUP BY ALL
),
compared AS (
    SELECT o.SiteID, o.n, least(o.n, coalesce(e.n, 0)) AS matched, d.day IS NOT NULL AS same_day
    FROM old_samples o LEFT JOIN new_samples e USING (SiteID, day, value)
    LEFT JOIN (SELECT DISTINCT SiteID, day FROM new_samples) d ON d.SiteID = o.SiteID AND d.day = o.day
)
SELECT SiteID, CAST(sum(n) AS BIGINT) AS n_legacy, CAST(sum(matched) AS BIGINT) AS n_matched,
       CAST(sum(CASE WHEN same_day THEN n - matched ELSE 0 END) AS BIGINT) AS n_same_day,
       CAST(sum(CASE WHEN same_day THEN 0 ELSE n - matched END) AS BIGINT) AS n_missing
FROM compared GROUP BY SiteID
