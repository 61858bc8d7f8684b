WITH rated AS (
    SELECT *, (review_scores_rating::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT AS nano_rating FROM listings
)
SELECT city, room_type,
    sign(sum(nano_rating)) * ((abs(sum(nano_rating)) // count(nano_rating) + 5000000) // 10000000) / 100 AS avg_rating
FROM rated
GROUP BY ALL
