SELECT city, snapshot_date, id, strftime(review_date, '%Y-%m') AS review_month FROM reviews
