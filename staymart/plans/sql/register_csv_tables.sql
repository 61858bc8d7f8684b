SELECT city, snapshot_date, count(*) AS row_count, max(review_date) AS latest_review FROM reviews GROUP BY ALL
