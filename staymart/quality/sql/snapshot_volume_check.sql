WITH counts AS (
    SELECT city, snapshot_date, 'listings' AS dataset, count(*) AS n FROM raw_listings GROUP BY ALL
    UNION ALL SELECT city, snapshot_date, 'calendar', count(*) FROM raw_calendar GROUP BY ALL
    UNION ALL SELECT city, snapshot_date, 'reviews', count(*) FROM raw_reviews GROUP BY ALL
),
expected AS (
    SELECT DISTINCT city, snapshot_date, unnest(['listings', 'calendar', 'reviews']) AS dataset FROM counts
)
SELECT e.*, coalesce(c.n, 0) AS row_count, b.n AS previous_rows,
    CASE WHEN c.n IS NULL THEN 'missing' WHEN b.n IS NULL THEN 'first' WHEN 4 * c.n < 3 * b.n THEN 'shrunk'
        WHEN 4 * c.n > 5 * b.n THEN 'grown' ELSE 'ok' END AS status
FROM expected e
LEFT JOIN counts c USING (city, snapshot_date, dataset)
ASOF LEFT JOIN counts b ON b.city = e.city AND b.dataset = e.dataset AND b.snapshot_date < e.snapshot_date
