-- Every listing row with every priced calendar row of its id. Billionths keep the means exact.
SELECT l.* EXCLUDE (price), c.price,
    c.price::VARCHAR::DECIMAL(28, 9) AS exact_price,
    (exact_price * 1000000000)::HUGEINT AS nano_price,
    (review_scores_rating::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT AS nano_rating
FROM listings l
JOIN calendar c ON c.listing_id = l.id AND c.price IS NOT NULL
