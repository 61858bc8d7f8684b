WITH gaps AS (
    SELECT *, review_date - lag(review_date) OVER (PARTITION BY reviewer_id ORDER BY review_date) AS gap
    FROM review
    WHERE reviewer_id IS NOT NULL AND review_date IS NOT NULL
)
SELECT reviewer_id, count(*) AS reviews, count(DISTINCT listing_id) AS listings, count(DISTINCT city) AS cities,
    min(review_date) AS first_review, max(review_date) AS last_review,
    median(gap)::DOUBLE AS median_gap_days, max(gap)::INTEGER AS max_gap_days
FROM gaps
GROUP BY ALL
HAVING count(*) > 1
