WITH numbered AS (
    SELECT *, calendar_date - (row_number() OVER (
        PARTITION BY city, snapshot_date, listing_id, state ORDER BY calendar_date))::INTEGER AS run
    FROM night
)
SELECT city, snapshot_date, listing_id, min(calendar_date) AS run_start, max(calendar_date) AS run_end, state,
    count(*)::INTEGER AS nights
FROM numbered
GROUP BY city, snapshot_date, listing_id, state, run
