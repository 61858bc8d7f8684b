WITH snapshots AS (
    SELECT l.city, l.snapshot_date, count(DISTINCT id) AS listings, count(DISTINCT host_id) AS hosts,
        avg(c.price) AS avg_price, 100 * count(*) FILTER (available = 'true') / count(*) AS pct_available
    FROM calendar c JOIN listing l ON (l.city, l.snapshot_date, l.id) = (c.city, c.snapshot_date, c.listing_id)
    WHERE c.price > 0
    GROUP BY ALL
)
SELECT *, lag(snapshot_date) OVER in_time AS previous_snapshot,
    listings - lag(listings) OVER in_time AS listings_change,
    avg_price / lag(avg_price) OVER in_time AS price_ratio
FROM snapshots
WINDOW in_time AS (PARTITION BY city ORDER BY snapshot_date)
