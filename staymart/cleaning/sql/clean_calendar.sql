WITH cells AS (
    SELECT CASE WHEN COLUMNS(* EXCLUDE (city, snapshot_date)) NOT IN ('', 'N/A', 'NaN', 'null', 'NULL')
                THEN COLUMNS(* EXCLUDE (city, snapshot_date)) END,
        city, snapshot_date
    FROM raw_calendar
),
typed AS (
    SELECT
    nullif(trim(regexp_replace(
        regexp_replace(COLUMNS(['listing_id', 'available']),
            '(https?://|www\.)[^\p{Z}\x09-\x0D\x1C-\x1F\x85]+', '', 'g'),
        '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), ' '), ''),
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
        THEN TRY_CAST(date AS DATE) END AS calendar_date,
    nullif(nullif(TRY_CAST(regexp_extract(translate(COLUMNS(['price', 'adjusted_price']), '$,', ''),
        '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)'
        || '[\p{Z}\x09-\x0D\x1C-\x1F\x85]*$', 1) AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE),
    TRY_CAST(trunc(nullif(nullif(TRY_CAST(regexp_extract(COLUMNS(['minimum_nights', 'maximum_nights']),
        '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)'
        || '[\p{Z}\x09-\x0D\x1C-\x1F\x85]*$', 1) AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)) AS INTEGER),
    city, snapshot_date
    FROM cells
)
SELECT listing_id, calendar_date,
    CASE lower(available) WHEN 't' THEN 'true' WHEN 'f' THEN 'false' ELSE lower(available) END AS available,
    price, adjusted_price, minimum_nights, maximum_nights, city, snapshot_date
FROM typed
