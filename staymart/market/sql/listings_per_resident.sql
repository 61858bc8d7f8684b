WITH areas AS (
    SELECT city, snapshot_date, lower(neighbourhood_cleansed) AS area, count(DISTINCT id) AS listings
    FROM listings
    WHERE neighbourhood_cleansed IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, census_year, residents, dwellings, 1000 * a.listings / residents AS per_1000_residents,
    CASE WHEN dwellings > 0 THEN 1000 * a.listings / dwellings END AS per_1000_dwellings
FROM areas a
LEFT JOIN area_census c ON c.city = a.city AND lower(trim(c.neighbourhood, ' ')) = area AND residents > 0
    AND census_year <= year(snapshot_date)
QUALIFY row_number() OVER (
    PARTITION BY a.city, snapshot_date, area ORDER BY census_year DESC, residents DESC, dwellings DESC NULLS LAST
) = 1
