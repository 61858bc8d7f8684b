WITH nightly AS (
    SELECT l.city, l.snapshot_date, id, number_of_reviews AS n, avg(c.price) AS price
    FROM calendar c JOIN listing l ON (l.city, l.snapshot_date, l.id) = (c.city, c.snapshot_date, c.listing_id)
    WHERE c.price > 0 AND number_of_reviews >= 0
    GROUP BY ALL
)
SELECT city, snapshot_date,
    CASE WHEN n = 0 THEN '0' WHEN n < 5 THEN '1-4' WHEN n < 20 THEN '5-19' ELSE '20+' END AS review_band,
    count(*) AS listings, avg(price) AS avg_price, median(price) AS median_price, max(price) AS max_price
FROM nightly
GROUP BY ALL
