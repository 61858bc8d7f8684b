SELECT count(DISTINCT id) AS total_listings,
    sign(sum(nano_price)) * ((abs(sum(nano_price)) // count(nano_price) + 5000000) // 10000000) / 100 AS avg_price,
    round(min(exact_price), 2)::DOUBLE AS min_price,
    round(max(exact_price), 2)::DOUBLE AS max_price,
    count(DISTINCT room_type) AS unique_room_types,
    count(DISTINCT neighbourhood_cleansed) AS unique_neighbourhoods,
    count(DISTINCT host_id) AS unique_hosts
FROM pairs
