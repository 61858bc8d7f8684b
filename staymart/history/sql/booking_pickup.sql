WITH snapshots AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY city ORDER BY snapshot_date) AS previous
    FROM (SELECT DISTINCT city, snapshot_date FROM raw_calendar)
)
SELECT n.city, n.snapshot_date, strftime(n.calendar_date, '%Y-%m') AS stay_month, count(*) AS compared_nights,
    count(*) FILTER (b.state = 'open') AS was_open,
    count(*) FILTER (b.state = 'open' AND n.state = 'closed') AS taken,
    count(*) FILTER (b.state = 'closed' AND n.state = 'open') AS released,
    taken / nullif(was_open, 0) AS pickup_rate
FROM night n
JOIN snapshots USING (city, snapshot_date)
JOIN night b ON b.city = n.city AND b.snapshot_date = previous AND b.listing_id = n.listing_id
    AND b.calendar_date = n.calendar_date
GROUP BY n.city, n.snapshot_date, stay_month
