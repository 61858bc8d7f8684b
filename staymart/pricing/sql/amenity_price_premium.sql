WITH kept AS (
    SELECT city, snapshot_date, id, price, amenities,
        count(*) OVER snapshot AS all_listings, median(price) OVER snapshot AS overall_median
    FROM listing
    WHERE price > 0 AND CASE WHEN json_valid(amenities) AND NOT regexp_matches(amenities, ', *\]$') THEN
        json_type(amenities) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(amenities, '$[*]')) END
    WINDOW snapshot AS (PARTITION BY city, snapshot_date)
),
offered AS (
    SELECT DISTINCT *, lower(trim(unnest(json_extract_string(amenities, '$[*]')), ' ')) AS amenity FROM kept
)
SELECT city, snapshot_date, amenity, count(*) AS listings, count(*) / max(all_listings) AS share,
    median(price) AS median_price, median(price) / max(overall_median) AS price_ratio
FROM offered
WHERE amenity != ''
GROUP BY ALL
