WITH published AS (
    SELECT 'listings' AS dataset, city, snapshot_date, id FROM listings
    UNION ALL SELECT 'calendar', city, snapshot_date, listing_id FROM calendar
    UNION ALL SELECT 'reviews', city, snapshot_date, listing_id FROM reviews
)
SELECT dataset, city, snapshot_date, count(*) AS row_count, count(DISTINCT id) AS listings
FROM published
GROUP BY ALL
