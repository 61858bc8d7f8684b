SELECT l.city, l.snapshot_date, neighbourhood_cleansed, room_type, count(*) AS priced_rows,
    avg(c.price) AS avg_price, min(c.price) AS min_price, max(c.price) AS max_price
FROM calendar c JOIN listing l ON (l.city, l.snapshot_date, l.id) = (c.city, c.snapshot_date, c.listing_id)
WHERE c.price > 0 AND neighbourhood_cleansed IS NOT NULL AND room_type IS NOT NULL
GROUP BY ALL
