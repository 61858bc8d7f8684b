SELECT id, name, description, host_id, neighbourhood, amenities, accommodates, price, review_scores_rating,
    city, snapshot_date
FROM listings
