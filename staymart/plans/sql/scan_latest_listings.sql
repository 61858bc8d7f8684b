SELECT city, snapshot_date, id, name, price
FROM listings
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY city)
