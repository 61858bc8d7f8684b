SELECT id, listing_id, review_date, reviewer_id, reviewer_name, comments, city,
    min(snapshot_date) OVER (PARTITION BY id) AS first_seen, snapshot_date AS last_seen
FROM reviews
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY snapshot_date DESC, review_date DESC, comments DESC, listing_id DESC,
        reviewer_id DESC, reviewer_name DESC, city DESC
) = 1
