SELECT city, snapshot_date, calendar_date, count(*) AS total_listings,
    count(*) FILTER (available = 'true') AS available_listings,
    ((20000 * available_listings + total_listings) // (2 * total_listings)) / 100 AS pct_available
FROM calendar
WHERE calendar_date IS NOT NULL
GROUP BY city, snapshot_date, calendar_date
