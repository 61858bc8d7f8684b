SELECT city, snapshot_date, id, last_scraped, processed_date FROM listings
