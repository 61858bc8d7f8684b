SELECT listing_id, min(review_date) AS first_review, max(review_date) AS last_review FROM reviews GROUP BY ALL
