SELECT city, snapshot_date, listing_id, calendar_date,
    CASE available WHEN 'true' THEN 'open' WHEN 'false' THEN 'closed' ELSE 'unknown' END AS state
FROM calendar
