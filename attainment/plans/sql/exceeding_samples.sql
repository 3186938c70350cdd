SELECT ID, AU, SiteID, bact_pairing, bact_spec_season, CollectionDate, ResultValue, limit_value
FROM is_gated WHERE ResultValue > limit_value
