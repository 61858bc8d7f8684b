SELECT city, snapshot_date, count(*) AS review_rows FROM raw_reviews GROUP BY ALL
