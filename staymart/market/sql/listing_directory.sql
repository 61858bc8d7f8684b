SELECT city, snapshot_date, id, name AS title, neighbourhood_cleansed AS area, host_name AS host FROM listings
