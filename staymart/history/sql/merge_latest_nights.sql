SELECT city, listing_id, calendar_date, available, price,
    min(snapshot_date) OVER same_night AS first_seen, snapshot_date AS last_seen
FROM calendar
WHERE listing_id IS NOT NULL AND calendar_date IS NOT NULL
WINDOW same_night AS (PARTITION BY city, listing_id, calendar_date)
QUALIFY row_number() OVER (same_night ORDER BY snapshot_date DESC, price, available) = 1
