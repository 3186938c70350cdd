SELECT AU, SiteID, SiteType, CollectionDate, Parameter, ResultValue, WS_SQMI, ORW, ID, Usability,
       month_num, month_day, bact_season, bact_pairing, CAST(lag AS INTEGER) AS lag, roll_geo
FROM gm_rolled
