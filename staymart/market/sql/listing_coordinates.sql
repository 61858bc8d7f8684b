SELECT city, snapshot_date, id, latitude, longitude FROM listings
