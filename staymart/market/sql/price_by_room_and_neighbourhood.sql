SELECT room_type, neighbourhood_cleansed,
    sign(sum(nano_price)) * ((abs(sum(nano_price)) // count(nano_price) + 5000000) // 10000000) / 100 AS avg_price,
    count(DISTINCT id) AS total_listings
FROM pairs
WHERE price > 0 AND room_type IS NOT NULL AND neighbourhood_cleansed IS NOT NULL
GROUP BY ALL
ORDER BY avg_price DESC, room_type, neighbourhood_cleansed
LIMIT 50
