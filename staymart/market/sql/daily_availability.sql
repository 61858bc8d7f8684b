SELECT calendar_date, count(*) AS total_listings, count(*) FILTER (available = 'true') AS available_listings,
    ((20000 * available_listings + total_listings) // (2 * total_listings)) / 100 AS pct_available
FROM calendar
GROUP BY calendar_date
HAVING calendar_date IS NOT NULL
ORDER BY calendar_date
LIMIT 30
