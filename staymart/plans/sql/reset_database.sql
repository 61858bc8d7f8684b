SELECT city, snapshot_date, count(*) AS stored_rows, false AS registered FROM raw_reviews GROUP BY ALL
