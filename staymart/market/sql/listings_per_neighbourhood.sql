SELECT city, neighbourhood_cleansed, count(DISTINCT id) AS listings FROM listings GROUP BY ALL
