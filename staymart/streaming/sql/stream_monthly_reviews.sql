SELECT city, strftime(review_date, '%Y-%m') AS review_month, count(DISTINCT (id, review_date)) AS total_reviews,
    max(review_date) AS latest_review
FROM reviews
WHERE id IS NOT NULL AND review_date IS NOT NULL
GROUP BY ALL
