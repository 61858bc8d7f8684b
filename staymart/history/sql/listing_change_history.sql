WITH snapshots AS (
    SELECT city, snapshot_date, row_number() OVER in_time AS place, lead(snapshot_date) OVER in_time AS next
    FROM (SELECT DISTINCT city, snapshot_date FROM raw_listings)
    WINDOW in_time AS (PARTITION BY city ORDER BY snapshot_date)
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY city, id, price, room_type, host_id ORDER BY place) AS run
    FROM listing JOIN snapshots USING (city, snapshot_date)
)
SELECT city, id, (row_number() OVER (PARTITION BY city, id ORDER BY min(place)))::INTEGER AS version,
    min(snapshot_date) AS valid_from, last(next ORDER BY place) AS valid_to, price, room_type, host_id
FROM runs
GROUP BY city, id, price, room_type, host_id, run
