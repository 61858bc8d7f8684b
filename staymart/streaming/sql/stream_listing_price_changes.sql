WITH seen AS (
    SELECT city, id, snapshot_date, min(price) AS price FROM listings WHERE id IS NOT NULL AND price > 0 GROUP BY ALL
)
SELECT n.city, n.id, n.snapshot_date, b.snapshot_date AS previous_snapshot, b.price AS previous_price, n.price,
    n.price / b.price AS price_ratio
FROM seen n ASOF JOIN seen b ON b.city = n.city AND b.id = n.id AND b.snapshot_date < n.snapshot_date
WHERE n.price != b.price
