SELECT AU, SiteID, SiteType, CollectionDate, Parameter, ResultValue, WS_SQMI, ORW, ID, Usability FROM extracted
