SELECT AU, SiteID, count(*) AS n_sample, min(WS_SQMI) AS min_ws_sqmi
FROM tagged WHERE bact_season = 'SECONDARY_WS' GROUP BY AU, SiteID
