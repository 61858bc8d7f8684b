SELECT city, snapshot_date, listing_id, count(*) AS priced_rows,
    count(*) FILTER (price < lower_limit) AS low_rows, count(*) FILTER (price > upper_limit) AS high_rows,
    lower_limit, upper_limit
FROM calendar JOIN price_limits USING (city, snapshot_date)
WHERE price > 0 AND listing_id IS NOT NULL
GROUP BY ALL
HAVING low_rows + high_rows > 0
