WITH nights AS (
    SELECT l.city, l.snapshot_date, id, host_id, neighbourhood_cleansed, room_type,
        count(listing_id) AS calendar_rows, count(*) FILTER (available = 'true') AS available_rows,
        count(*) FILTER (c.price > 0) AS priced_rows, avg(c.price) FILTER (c.price > 0) AS avg_price,
        min(c.price) FILTER (c.price > 0) AS min_price, max(c.price) FILTER (c.price > 0) AS max_price
    FROM listing l LEFT JOIN calendar c ON (l.city, l.snapshot_date, l.id) = (c.city, c.snapshot_date, c.listing_id)
    GROUP BY ALL
)
SELECT l.*, count(DISTINCT c.id) AS reviews, max(review_date) AS last_review_date
FROM nights l LEFT JOIN reviews c ON (l.city, l.snapshot_date, l.id) = (c.city, c.snapshot_date, c.listing_id)
GROUP BY ALL
