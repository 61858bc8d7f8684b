SELECT city, snapshot_date, neighbourhood_cleansed, property_type, count(*) AS listings,
    count(*) / sum(count(*)) OVER area AS share,
    (rank() OVER (area ORDER BY count(*) DESC))::INTEGER AS type_rank
FROM listing
WHERE neighbourhood_cleansed IS NOT NULL AND property_type IS NOT NULL
GROUP BY city, snapshot_date, neighbourhood_cleansed, property_type
WINDOW area AS (PARTITION BY city, snapshot_date, neighbourhood_cleansed)
