WITH reviewed AS (SELECT listing_id, count(*) AS found FROM reviews GROUP BY ALL)
SELECT id, count(*) AS listing_rows, coalesce(found, 0) AS review_rows
FROM listings LEFT JOIN reviewed ON listing_id = id
WHERE id IS NOT NULL
GROUP BY ALL
