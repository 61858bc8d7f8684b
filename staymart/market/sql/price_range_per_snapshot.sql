SELECT city, snapshot_date, min(price) AS min_price, max(price) AS max_price FROM calendar GROUP BY ALL
