SELECT city, snapshot_date, listing_id, calendar_date + 1 AS gap_start,
    lead(calendar_date) OVER (PARTITION BY city, snapshot_date, listing_id ORDER BY calendar_date) - 1 AS gap_end,
    (gap_end - calendar_date)::INTEGER AS missing_nights
FROM calendar
WHERE listing_id IS NOT NULL AND calendar_date IS NOT NULL
QUALIFY missing_nights > 0
