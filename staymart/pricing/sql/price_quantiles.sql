WITH sorted AS (
    SELECT l.city, l.snapshot_date, room_type, count(*) AS n, list(c.price ORDER BY c.price) AS prices
    FROM calendar c JOIN listing l ON (l.city, l.snapshot_date, l.id) = (c.city, c.snapshot_date, c.listing_id)
    WHERE c.price > 0 AND room_type IS NOT NULL
    GROUP BY ALL
)
SELECT city, snapshot_date, room_type, n AS priced_rows,
    prices[ceil(5 * n / 100)::BIGINT] AS p05, prices[ceil(50 * n / 100)::BIGINT] AS p50,
    prices[ceil(95 * n / 100)::BIGINT] AS p95, prices[ceil(99 * n / 100)::BIGINT] AS p99
FROM sorted
