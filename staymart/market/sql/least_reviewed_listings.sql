SELECT id, name, number_of_reviews AS total_reviews,
    sign(sum(nano_price)) * ((abs(sum(nano_price)) // count(nano_price) + 5000000) // 10000000) / 100 AS avg_price
FROM pairs
WHERE name IS NOT NULL AND number_of_reviews IS NOT NULL
GROUP BY ALL
ORDER BY total_reviews, id, name
LIMIT 20
