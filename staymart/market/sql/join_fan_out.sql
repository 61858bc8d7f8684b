WITH nights AS (SELECT listing_id AS id, count(*) AS calendar_rows FROM calendar GROUP BY ALL),
reviewed AS (SELECT listing_id, count(*) AS found FROM reviews GROUP BY ALL)
SELECT id, count(*) AS listing_rows, calendar_rows, coalesce(found, 0) AS review_rows,
    sum(calendar_rows * coalesce(found, 1))::BIGINT AS joined_rows
FROM listings JOIN nights USING (id) LEFT JOIN reviewed ON listing_id = id
GROUP BY ALL
