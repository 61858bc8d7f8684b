SELECT host_id, host_name,
    sign(sum(nano_price)) * ((abs(sum(nano_price)) // count(nano_price) + 5000000) // 10000000) / 100
        AS avg_price_per_host,
    count(DISTINCT id) AS total_listings,
    sign(sum(nano_rating)) * ((abs(sum(nano_rating)) // count(nano_rating) + 5000000) // 10000000) / 100 AS avg_rating
FROM pairs
WHERE price > 0 AND host_id IS NOT NULL
GROUP BY ALL
HAVING total_listings > 1
ORDER BY avg_rating DESC NULLS LAST, host_id, host_name NULLS LAST
LIMIT 10
