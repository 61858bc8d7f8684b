SELECT strftime(review_date, '%Y-%m') AS review_month, count(*) AS total_reviews
FROM reviews
WHERE review_date IS NOT NULL
GROUP BY ALL
ORDER BY review_month DESC
LIMIT 24
