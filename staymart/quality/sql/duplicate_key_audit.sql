WITH variants AS (
    SELECT 'listings' AS dataset, city, snapshot_date, id AS key, copies
    FROM (SELECT *, count(*) AS copies FROM listings GROUP BY ALL)
    UNION ALL
    SELECT 'calendar', city, snapshot_date, calendar_date::VARCHAR || listing_id, copies
    FROM (SELECT *, count(*) AS copies FROM calendar GROUP BY ALL)
    UNION ALL
    SELECT 'reviews', city, snapshot_date, id, copies
    FROM (SELECT *, count(*) AS copies FROM reviews GROUP BY ALL)
),
keys AS (
    SELECT dataset, city, snapshot_date, key, sum(copies)::BIGINT AS n, count(*) AS versions
    FROM variants
    GROUP BY ALL
)
SELECT dataset, city, snapshot_date, sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS keyless_rows, count(key) AS distinct_keys,
    count(key) FILTER (n > 1) AS repeated_keys, count(key) FILTER (versions > 1) AS conflicting_keys,
    coalesce(max(n) FILTER (key IS NOT NULL), 0) AS max_rows_per_key
FROM keys
GROUP BY ALL
