SELECT year(CASE WHEN regexp_full_match(host_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND host_since >= '0001'
        THEN TRY_CAST(host_since AS DATE) END)::INTEGER AS host_year,
    count(*) AS listing_rows
FROM listings
GROUP BY ALL
