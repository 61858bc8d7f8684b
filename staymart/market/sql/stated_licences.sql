SELECT city, snapshot_date, id, license FROM raw_listings WHERE license != ''
