SELECT city, snapshot_date, listing_id, calendar_date,
    CASE WHEN bool_or(available = 'true') THEN 'open' WHEN bool_or(available = 'false') THEN 'closed' END AS state,
    min(price) FILTER (price > 0) AS price
FROM calendar
WHERE listing_id IS NOT NULL AND calendar_date IS NOT NULL
GROUP BY ALL
HAVING state IS NOT NULL
