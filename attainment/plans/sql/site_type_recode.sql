SELECT AU, SiteID,
       CASE lower(trim(SiteType)) WHEN 'river/stream' THEN 'River/Stream' WHEN 'lake/reservoir' THEN 'Lake/Reservoir'
            WHEN 'lakes' THEN 'Lake/Reservoir' ELSE SiteType END AS SiteType,
       CollectionDate, Parameter, ResultValue, WS_SQMI, ORW, ID, Usability
FROM period_rows
