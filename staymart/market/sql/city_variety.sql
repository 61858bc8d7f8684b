SELECT city, count(*) AS listing_rows, count(DISTINCT id) AS listings, count(DISTINCT host_id) AS hosts,
    count(DISTINCT neighbourhood_cleansed) AS neighbourhoods, count(DISTINCT room_type) AS room_types
FROM listings
GROUP BY ALL
