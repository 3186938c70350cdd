SELECT * FROM listing_rows
