SELECT id, name,
    count(*) * (SELECT count(r.id) FROM reviews r WHERE r.listing_id = p.id) AS num_reviews,
    sign(sum(nano_price)) * ((abs(sum(nano_price)) // count(nano_price) + 5000000) // 10000000) / 100 AS avg_price
FROM pairs p
WHERE id IN (SELECT listing_id FROM reviews WHERE id IS NOT NULL)
GROUP BY id, name
ORDER BY 3 DESC, id, name NULLS LAST
LIMIT 10
