SELECT 'listings' AS table_name, city, snapshot_date, count(*) AS row_count, 82 AS column_count
FROM raw_listings GROUP BY ALL
UNION ALL SELECT 'calendar', city, snapshot_date, count(*), 9 FROM raw_calendar GROUP BY ALL
UNION ALL SELECT 'reviews', city, snapshot_date, count(*), 8 FROM raw_reviews GROUP BY ALL
