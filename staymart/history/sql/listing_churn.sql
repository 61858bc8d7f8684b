WITH snapshots AS (
    SELECT city, snapshot_date, coalesce(list(DISTINCT id) FILTER (id IS NOT NULL), []) AS ids
    FROM listings
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(snapshot_date) OVER in_time AS previous_snapshot,
        coalesce(lag(ids) OVER in_time, []) AS previous_ids,
        coalesce(flatten(list(ids) OVER (in_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS earlier_ids
    FROM snapshots
    WINDOW in_time AS (PARTITION BY city ORDER BY snapshot_date)
)
SELECT city, snapshot_date, previous_snapshot, len(ids) AS listings,
    len(list_intersect(ids, previous_ids)) AS kept, len(ids) - len(list_intersect(ids, earlier_ids)) AS added,
    len(ids) - kept - added AS returned, len(previous_ids) - kept AS removed
FROM compared
