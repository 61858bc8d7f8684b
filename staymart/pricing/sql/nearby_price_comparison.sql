WITH located AS (
    SELECT city, snapshot_date, id, room_type, price, radians(latitude) AS lat, radians(longitude) AS lon
    FROM listing
    WHERE price > 0 AND room_type IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
around AS (
    SELECT city, snapshot_date, a.id, count(*) AS found, median(b.price) AS neighbour_median
    FROM located a JOIN located b USING (city, snapshot_date, room_type)
    WHERE a.id != b.id AND 2 * 6371000 * asin(least(1, sqrt(
        sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 500
    GROUP BY ALL
)
SELECT city, snapshot_date, id, price, coalesce(found, 0) AS neighbours, neighbour_median,
    price / neighbour_median AS price_ratio
FROM located LEFT JOIN around USING (city, snapshot_date, id)
