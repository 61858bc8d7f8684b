WITH nights AS (SELECT listing_id, count(*) AS calendar_rows FROM calendar GROUP BY ALL)
SELECT id, count(*) AS listing_rows, calendar_rows FROM listings JOIN nights ON listing_id = id GROUP BY ALL
