WITH newest AS (SELECT city, max(snapshot_date) AS day FROM raw_listings GROUP BY ALL)
SELECT id, city, name, host_id, neighbourhood_cleansed, room_type, price,
    min(snapshot_date) OVER (PARTITION BY id) AS first_seen, snapshot_date AS last_seen,
    snapshot_date = day AS active
FROM listings JOIN newest USING (city)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY snapshot_date DESC, last_scraped DESC, price DESC, city DESC, name DESC,
        host_id DESC, neighbourhood_cleansed DESC, room_type DESC
) = 1
