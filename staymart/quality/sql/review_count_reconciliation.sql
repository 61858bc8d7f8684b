SELECT l.city, l.snapshot_date, l.id, number_of_reviews AS declared_reviews, count(r.id) AS review_rows,
    count(DISTINCT r.id) AS distinct_reviews, number_of_reviews - distinct_reviews AS difference
FROM listing l LEFT JOIN reviews r ON (l.city, l.snapshot_date, l.id) = (r.city, r.snapshot_date, r.listing_id)
GROUP BY l.city, l.snapshot_date, l.id, number_of_reviews
