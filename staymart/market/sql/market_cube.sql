WITH matched AS (
    SELECT c.*, neighbourhood_cleansed, room_type, strftime(calendar_date, '%Y-%m') AS stay_month
    FROM calendar c JOIN listing l ON (l.city, l.snapshot_date, l.id) = (c.city, c.snapshot_date, c.listing_id)
)
SELECT city, snapshot_date, grouping(neighbourhood_cleansed, room_type, stay_month)::INTEGER AS subtotal_level,
    neighbourhood_cleansed, room_type, stay_month, count(DISTINCT listing_id) AS listings,
    count(*) AS calendar_rows, count(*) FILTER (available = 'true') AS available_rows,
    avg(price) FILTER (price > 0) AS avg_price
FROM matched
GROUP BY city, snapshot_date, CUBE (neighbourhood_cleansed, room_type, stay_month)
