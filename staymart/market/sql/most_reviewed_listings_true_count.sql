WITH names AS (SELECT id, min(name) AS name FROM listings GROUP BY id),
counts AS (SELECT listing_id, count(DISTINCT id) AS num_reviews FROM reviews GROUP BY listing_id),
prices AS (SELECT listing_id, (price::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT AS nano_price FROM calendar)
SELECT id, name, num_reviews,
    sign(sum(nano_price)) * ((abs(sum(nano_price)) // count(nano_price) + 5000000) // 10000000) / 100 AS avg_price
FROM counts JOIN prices USING (listing_id) JOIN names ON id = listing_id
WHERE num_reviews > 0 AND nano_price IS NOT NULL
GROUP BY ALL
ORDER BY num_reviews DESC, id
LIMIT 10
