SELECT city, snapshot_date, id, date AS raw_date,
    CASE WHEN length(date) = 10 AND date >= '0001' THEN TRY_CAST(date AS DATE) END AS review_date
FROM raw_reviews
WHERE regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
