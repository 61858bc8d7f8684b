SELECT * RENAME (date AS review_date) FROM raw_reviews
