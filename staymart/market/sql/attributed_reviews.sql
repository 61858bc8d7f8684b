SELECT city, snapshot_date, id, reviewer_id, review_date
FROM reviews
WHERE reviewer_id IS NOT NULL AND review_date IS NOT NULL
