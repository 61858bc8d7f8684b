SELECT reviewer_id, reviewer_name, count(review_date) AS num_reviews,
    min(review_date) AS first_review, max(review_date) AS last_review
FROM reviews
GROUP BY ALL
HAVING reviewer_id IS NOT NULL AND num_reviews > 0
ORDER BY num_reviews DESC, reviewer_id, reviewer_name NULLS LAST
LIMIT 5
