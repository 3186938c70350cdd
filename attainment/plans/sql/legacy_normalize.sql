SELECT AUID AS AU, SiteID,
       CASE WHEN regexp_full_match(DateCollected, '(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})') THEN TRY_CAST(printf('%04d-%02d-%02d',
           CASE WHEN length(regexp_extract(DateCollected, '/(\d+)$', 1)) = 4
                THEN CAST(regexp_extract(DateCollected, '/(\d+)$', 1) AS INTEGER)
                WHEN CAST(regexp_extract(DateCollected, '/(\d+)$', 1) AS INTEGER) <= 68
                THEN 2000 + CAST(regexp_extract(DateCollected, '/(\d+)$', 1) AS INTEGER)
                ELSE 1900 + CAST(regexp_extract(DateCollected, '/(\d+)$', 1) AS INTEGER) END,
           CAST(regexp_extract(DateCollected, '^(\d+)/', 1) AS INTEGER),
           CAST(regexp_extract(DateCollected, '^\d+/(\d+)/', 1) AS INTEGER)) AS DATE) END AS CollectionDate,
       regexp_replace(ParameterName, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS ParameterName,
       ResultValue, SiteType, ORW_Status AS ORW, WS_SQMI, RecordID
FROM bact_data_legacy
