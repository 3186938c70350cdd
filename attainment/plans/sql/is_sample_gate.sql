SELECT * EXCLUDE (limit_value) FROM is_gated
