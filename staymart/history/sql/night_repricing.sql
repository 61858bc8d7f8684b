WITH snapshots AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY city ORDER BY snapshot_date) AS previous
    FROM (SELECT DISTINCT city, snapshot_date FROM raw_calendar)
),
offered AS (SELECT * FROM night WHERE state = 'open' AND price IS NOT NULL)
SELECT n.city, n.snapshot_date, strftime(n.calendar_date, '%Y-%m') AS stay_month, count(*) AS compared_nights,
    count(*) FILTER (n.price > b.price) AS raised, count(*) FILTER (n.price < b.price) AS lowered,
    geomean(n.price / b.price) AS price_ratio
FROM offered n
JOIN snapshots USING (city, snapshot_date)
JOIN offered b ON b.city = n.city AND b.snapshot_date = previous AND b.listing_id = n.listing_id
    AND b.calendar_date = n.calendar_date
GROUP BY ALL
