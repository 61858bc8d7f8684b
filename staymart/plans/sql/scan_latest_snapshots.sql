SELECT city, snapshot_date, strftime(calendar_date, '%Y-%m') AS stay_month, count(*) AS calendar_rows,
    count(*) FILTER (available = 'true') AS available_rows, avg(price) FILTER (price > 0) AS avg_price
FROM calendar
WHERE (city, snapshot_date) IN (SELECT (city, max(snapshot_date)) FROM raw_calendar GROUP BY city)
GROUP BY ALL
