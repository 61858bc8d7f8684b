-- Every raw cell with its kind, its reading under each rule, and whether its own rule loses it.
WITH cells AS (
    SELECT 'listings' AS dataset, * FROM raw_listings
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (city, snapshot_date))))
    UNION ALL
    SELECT 'calendar' AS dataset, * FROM raw_calendar
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (city, snapshot_date))))
    UNION ALL
    SELECT 'reviews' AS dataset, * FROM raw_reviews
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (city, snapshot_date))))
)
SELECT *,
    CASE
        WHEN dataset = 'listings' AND column_name IN (
            'id', 'listing_url', 'name', 'description', 'neighborhood_overview', 'picture_url',
            'host_id', 'host_url', 'host_name', 'host_about', 'host_response_time',
            'host_thumbnail_url', 'host_picture_url', 'host_verifications', 'neighbourhood_cleansed',
            'property_type', 'room_type', 'amenities', 'license'
        ) THEN 'text'
        WHEN dataset = 'listings' AND column_name IN (
            'latitude', 'longitude', 'bathrooms', 'bedrooms', 'beds', 'minimum_nights_avg_ntm',
            'maximum_nights_avg_ntm', 'estimated_occupancy_l365d', 'estimated_revenue_l365d',
            'review_scores_rating', 'review_scores_accuracy', 'review_scores_cleanliness',
            'review_scores_checkin', 'review_scores_communication', 'review_scores_location',
            'review_scores_value', 'reviews_per_month'
        ) THEN 'number'
        WHEN dataset = 'listings' AND column_name IN (
            'accommodates', 'minimum_nights', 'maximum_nights', 'minimum_minimum_nights',
            'maximum_minimum_nights', 'minimum_maximum_nights', 'maximum_maximum_nights',
            'availability_30', 'availability_60', 'availability_90', 'availability_365',
            'number_of_reviews', 'number_of_reviews_ltm', 'number_of_reviews_l30d', 'availability_eoy',
            'number_of_reviews_ly', 'calculated_host_listings_count',
            'calculated_host_listings_count_entire_homes',
            'calculated_host_listings_count_private_rooms',
            'calculated_host_listings_count_shared_rooms'
        ) THEN 'integer'
        WHEN dataset = 'listings' AND column_name IN ('price') THEN 'price'
        WHEN dataset = 'calendar' AND column_name IN ('listing_id') THEN 'text'
        WHEN dataset = 'calendar' AND column_name IN ('available') THEN 'flag'
        WHEN dataset = 'calendar' AND column_name IN ('minimum_nights', 'maximum_nights') THEN 'integer'
        WHEN dataset = 'calendar' AND column_name IN ('price', 'adjusted_price') THEN 'price'
        WHEN dataset = 'calendar' AND column_name IN ('date') THEN 'date'
        WHEN dataset = 'reviews' AND column_name IN (
            'listing_id', 'id', 'reviewer_id', 'reviewer_name', 'comments'
        ) THEN 'text'
        WHEN dataset = 'reviews' AND column_name IN ('date') THEN 'date'
        ELSE 'plain'
    END AS kind,
    nullif(trim(regexp_replace(
        regexp_replace(raw_value, '(https?://|www\.)[^\p{Z}\x09-\x0D\x1C-\x1F\x85]+', '', 'g'),
        '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), ' '), '') AS as_text,
    nullif(nullif(TRY_CAST(regexp_extract(raw_value,
        '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)'
        || '[\p{Z}\x09-\x0D\x1C-\x1F\x85]*$', 1) AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE) AS as_number,
    nullif(nullif(TRY_CAST(regexp_extract(translate(raw_value, '$,', ''),
        '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)'
        || '[\p{Z}\x09-\x0D\x1C-\x1F\x85]*$', 1) AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE) AS as_price,
    CASE WHEN regexp_full_match(raw_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND raw_value >= '0001'
        THEN TRY_CAST(raw_value AS DATE) END AS as_date,
    raw_value IN ('', 'N/A', 'NaN', 'null', 'NULL') AS is_token,
    NOT is_token AND CASE kind
        WHEN 'plain' THEN false
        WHEN 'number' THEN as_number IS NULL
        WHEN 'integer' THEN TRY_CAST(trunc(as_number) AS INTEGER) IS NULL
        WHEN 'price' THEN as_price IS NULL
        WHEN 'date' THEN as_date IS NULL
        ELSE as_text IS NULL
    END AS is_lost
FROM cells
