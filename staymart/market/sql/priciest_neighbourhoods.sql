SELECT neighbourhood_cleansed, count(DISTINCT id) AS total_listings,
    sign(sum(nano_price)) * ((abs(sum(nano_price)) // count(nano_price) + 5000000) // 10000000) / 100 AS avg_price,
    round(min(exact_price), 2)::DOUBLE AS min_price,
    round(max(exact_price), 2)::DOUBLE AS max_price
FROM pairs
WHERE price > 0 AND neighbourhood_cleansed IS NOT NULL
GROUP BY ALL
HAVING total_listings >= 5
ORDER BY avg_price DESC, neighbourhood_cleansed
LIMIT 20
