SELECT city, snapshot_date, id, price
FROM listing
WHERE price > 0
ORDER BY price, city, snapshot_date, id
LIMIT 20
