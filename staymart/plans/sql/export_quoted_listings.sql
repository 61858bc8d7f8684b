SELECT * EXCLUDE (processed_date) FROM listings
