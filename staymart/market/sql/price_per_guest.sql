SELECT city, snapshot_date, id,
    (((price::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT // accommodates + 5000000) // 10000000) / 100
        AS guest_price
FROM listings
WHERE price > 0 AND accommodates > 0
