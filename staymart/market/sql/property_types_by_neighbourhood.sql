SELECT neighbourhood_cleansed, property_type, count(DISTINCT id) AS total_listings
FROM listings
WHERE neighbourhood_cleansed IS NOT NULL AND property_type IS NOT NULL
GROUP BY ALL
ORDER BY total_listings DESC, neighbourhood_cleansed, property_type
LIMIT 50
