SELECT city, snapshot_date, count(*) AS row_count FROM raw_reviews GROUP BY ALL
