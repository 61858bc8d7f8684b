SELECT listing_id, count(*) AS calendar_rows, count(*) FILTER (available = 'true') AS available_rows
FROM calendar
GROUP BY ALL
