SELECT city, snapshot_date, id, accommodates, minimum_nights, maximum_nights FROM listings
