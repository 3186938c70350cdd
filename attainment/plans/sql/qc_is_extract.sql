SELECT * EXCLUDE (limit_value) FROM is_gated WHERE AU IN (SELECT AU FROM listing_rows) ORDER BY AU, CollectionDate, ID
