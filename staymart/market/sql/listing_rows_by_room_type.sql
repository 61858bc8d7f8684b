SELECT city, snapshot_date, room_type, count(*) AS listing_rows FROM listings GROUP BY ALL
