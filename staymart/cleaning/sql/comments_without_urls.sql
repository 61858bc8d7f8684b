SELECT city, snapshot_date, id,
    regexp_replace(comments, '(https?://|www\.)[^\p{Z}\x09-\x0D\x1C-\x1F\x85]+', '', 'g') AS comments
FROM raw_reviews
