SELECT city, snapshot_date, count(id) AS with_id, count(reviewer_id) AS with_reviewer,
    count(review_date) AS with_date
FROM reviews
GROUP BY ALL
