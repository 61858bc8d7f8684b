WITH l AS (SELECT city, snapshot_date, id AS listing_id, count(*) AS n FROM listings GROUP BY ALL),
c AS (SELECT city, snapshot_date, listing_id, count(*) AS n, max(price) AS top FROM calendar GROUP BY ALL),
r AS (SELECT city, snapshot_date, listing_id, count(*) AS n FROM reviews GROUP BY ALL)
SELECT city, snapshot_date, listing_id,
    CASE WHEN l.n IS NULL THEN 'no_listing' WHEN c.n IS NULL THEN 'no_calendar'
        WHEN coalesce(top, 0) <= 0 THEN 'no_price' END AS problem,
    coalesce(l.n, 0) AS listing_rows, coalesce(c.n, 0) AS calendar_rows, coalesce(r.n, 0) AS review_rows
FROM l FULL JOIN c USING (city, snapshot_date, listing_id) FULL JOIN r USING (city, snapshot_date, listing_id)
WHERE listing_id IS NOT NULL AND problem IS NOT NULL
