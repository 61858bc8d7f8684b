WITH numbered AS (
    SELECT *,
        calendar_date - (row_number() OVER (
            PARTITION BY city, snapshot_date, listing_id, state ORDER BY calendar_date))::INTEGER AS run,
        count(*) FILTER (state = 'closed') OVER (
            PARTITION BY city, snapshot_date, listing_id ORDER BY calendar_date
            RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY FOLLOWING) AS closed_sides
    FROM night
),
stretches AS (
    SELECT city, snapshot_date, listing_id AS id, count(*) AS nights, sum(closed_sides) = 2 AS enclosed
    FROM numbered
    WHERE state = 'open'
    GROUP BY city, snapshot_date, listing_id, run
)
SELECT city, snapshot_date, room_type, sum(nights)::BIGINT AS open_nights,
    coalesce(sum(nights) FILTER (enclosed AND nights < minimum_nights), 0)::BIGINT AS stranded,
    stranded / open_nights AS stranded_share
FROM stretches JOIN listing USING (city, snapshot_date, id)
GROUP BY city, snapshot_date, room_type
