WITH kept AS (
    SELECT city, snapshot_date, listing_id AS id, (price::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT AS nano_price
    FROM calendar JOIN price_limits USING (city, snapshot_date)
    WHERE price > 0 AND price BETWEEN lower_limit AND upper_limit
),
areas AS (
    SELECT city, snapshot_date, neighbourhood_cleansed, count(DISTINCT id) AS total_listings,
        ((sum(nano_price) // count(*) + 5000000) // 10000000) / 100 AS avg_price
    FROM kept JOIN listing USING (city, snapshot_date, id)
    WHERE neighbourhood_cleansed IS NOT NULL
    GROUP BY ALL
    HAVING total_listings >= 5
)
SELECT *, (row_number() OVER (
    PARTITION BY city, snapshot_date ORDER BY avg_price DESC, neighbourhood_cleansed))::INTEGER AS price_rank
FROM areas
QUALIFY price_rank <= 20
