WITH snapshots AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY city ORDER BY snapshot_date) AS previous
    FROM (SELECT DISTINCT city, snapshot_date FROM raw_reviews)
),
histories AS (
    SELECT city, id, min(review_date) AS day, list(snapshot_date) AS seen
    FROM reviews
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT city, snapshot_date, strftime(day, '%Y-%m') AS review_month,
    count(*) FILTER (list_min(seen) = snapshot_date AND day < previous) AS late_reviews,
    count(*) FILTER (list_contains(seen, previous) AND NOT list_contains(seen, snapshot_date)) AS withdrawn_reviews
FROM histories JOIN snapshots USING (city)
WHERE day IS NOT NULL AND previous IS NOT NULL
GROUP BY ALL
HAVING late_reviews + withdrawn_reviews > 0
