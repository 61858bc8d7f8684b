WITH cells AS (
    SELECT CASE WHEN COLUMNS(* EXCLUDE (city, snapshot_date)) NOT IN ('', 'N/A', 'NaN', 'null', 'NULL')
                THEN COLUMNS(* EXCLUDE (city, snapshot_date)) END,
        city, snapshot_date
    FROM raw_reviews
),
typed AS (
    SELECT
    nullif(trim(regexp_replace(
        regexp_replace(COLUMNS(['listing_id', 'id', 'reviewer_id', 'reviewer_name', 'comments']),
            '(https?://|www\.)[^\p{Z}\x09-\x0D\x1C-\x1F\x85]+', '', 'g'),
        '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), ' '), ''),
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
        THEN TRY_CAST(date AS DATE) END AS review_date,
    city, snapshot_date
    FROM cells
)
SELECT listing_id, id, review_date, reviewer_id, reviewer_name, comments, city, snapshot_date
FROM typed
