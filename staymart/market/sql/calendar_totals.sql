SELECT count(*) AS calendar_rows, count(*) FILTER (available = 'true') AS available_rows,
    count(*) FILTER (price > 0) AS priced_rows
FROM calendar
