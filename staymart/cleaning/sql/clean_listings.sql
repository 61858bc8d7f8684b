WITH cells AS (
    SELECT CASE WHEN COLUMNS(* EXCLUDE (city, snapshot_date)) NOT IN ('', 'N/A', 'NaN', 'null', 'NULL')
                THEN COLUMNS(* EXCLUDE (city, snapshot_date)) END,
        city, snapshot_date
    FROM raw_listings
),
typed AS (
    SELECT
    nullif(trim(regexp_replace(
        regexp_replace(COLUMNS([
            'id', 'listing_url', 'name', 'description', 'neighborhood_overview', 'picture_url',
            'host_id', 'host_url', 'host_name', 'host_about', 'host_response_time',
            'host_thumbnail_url', 'host_picture_url', 'host_verifications', 'neighbourhood_cleansed',
            'property_type', 'room_type', 'amenities', 'license'
        ]), '(https?://|www\.)[^\p{Z}\x09-\x0D\x1C-\x1F\x85]+', '', 'g'),
        '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), ' '), ''),
    nullif(nullif(TRY_CAST(regexp_extract(COLUMNS([
            'latitude', 'longitude', 'bathrooms', 'bedrooms', 'beds', 'minimum_nights_avg_ntm',
            'maximum_nights_avg_ntm', 'estimated_occupancy_l365d', 'estimated_revenue_l365d',
            'review_scores_rating', 'review_scores_accuracy', 'review_scores_cleanliness',
            'review_scores_checkin', 'review_scores_communication', 'review_scores_location',
            'review_scores_value', 'reviews_per_month'
        ]),
        '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)'
        || '[\p{Z}\x09-\x0D\x1C-\x1F\x85]*$', 1) AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE),
    TRY_CAST(trunc(nullif(nullif(TRY_CAST(regexp_extract(COLUMNS([
            'accommodates', 'minimum_nights', 'maximum_nights', 'minimum_minimum_nights',
            'maximum_minimum_nights', 'minimum_maximum_nights', 'maximum_maximum_nights',
            'availability_30', 'availability_60', 'availability_90', 'availability_365',
            'number_of_reviews', 'number_of_reviews_ltm', 'number_of_reviews_l30d', 'availability_eoy',
            'number_of_reviews_ly', 'calculated_host_listings_count',
            'calculated_host_listings_count_entire_homes',
            'calculated_host_listings_count_private_rooms',
            'calculated_host_listings_count_shared_rooms'
        ]),
        '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)'
        || '[\p{Z}\x09-\x0D\x1C-\x1F\x85]*$', 1) AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)) AS INTEGER),
    nullif(nullif(TRY_CAST(regexp_extract(translate(price, '$,', ''),
        '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)'
        || '[\p{Z}\x09-\x0D\x1C-\x1F\x85]*$', 1) AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE) AS price,
    COLUMNS([
            'scrape_id', 'last_scraped', 'source', 'host_since', 'host_location', 'host_response_rate',
            'host_acceptance_rate', 'host_is_superhost', 'host_neighbourhood', 'host_listings_count',
            'host_total_listings_count', 'host_has_profile_pic', 'host_identity_verified',
            'neighbourhood', 'neighbourhood_group_cleansed', 'bathrooms_text', 'calendar_updated',
            'has_availability', 'calendar_last_scraped', 'first_review', 'last_review',
            'instant_bookable'
        ]),
    city, snapshot_date
    FROM cells
)
SELECT
    id, listing_url, scrape_id, last_scraped, source, name, description, neighborhood_overview,
    picture_url, host_id, host_url, host_name, host_since, host_location, host_about,
    host_response_time, host_response_rate, host_acceptance_rate, host_is_superhost, host_thumbnail_url,
    host_picture_url, host_neighbourhood, host_listings_count, host_total_listings_count,
    host_verifications, host_has_profile_pic, host_identity_verified, neighbourhood,
    neighbourhood_cleansed, neighbourhood_group_cleansed, latitude, longitude, property_type, room_type,
    accommodates, bathrooms, bathrooms_text, bedrooms, beds, amenities, price, minimum_nights,
    maximum_nights, minimum_minimum_nights, maximum_minimum_nights, minimum_maximum_nights,
    maximum_maximum_nights, minimum_nights_avg_ntm, maximum_nights_avg_ntm, calendar_updated,
    has_availability, availability_30, availability_60, availability_90, availability_365,
    calendar_last_scraped, number_of_reviews, number_of_reviews_ltm, number_of_reviews_l30d,
    availability_eoy, number_of_reviews_ly, estimated_occupancy_l365d, estimated_revenue_l365d,
    first_review, last_review, review_scores_rating, review_scores_accuracy, review_scores_cleanliness,
    review_scores_checkin, review_scores_communication, review_scores_location, review_scores_value,
    license, instant_bookable, calculated_host_listings_count,
    calculated_host_listings_count_entire_homes, calculated_host_listings_count_private_rooms,
    calculated_host_listings_count_shared_rooms, reviews_per_month,
    current_date AS processed_date, city, snapshot_date
FROM typed
