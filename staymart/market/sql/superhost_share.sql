WITH counts AS (
    SELECT city, snapshot_date, count(*) AS total,
        count(*) FILTER (lower(nullif(trim(regexp_replace(
        regexp_replace(host_is_superhost, '(https?://|www\.)[^\p{Z}\x09-\x0D\x1C-\x1F\x85]+', '', 'g'),
        '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), ' '), '')) IN ('t', 'true')) AS badged
    FROM listings
    GROUP BY ALL
)
SELECT city, snapshot_date, ((20000 * badged + total) // (2 * total)) / 100 AS pct_superhost FROM counts
