WITH days AS (
    SELECT city, snapshot_date, calendar_date, (calendar_date - snapshot_date)::INTEGER AS days_ahead,
        count(*) AS nights, count(*) FILTER (state = 'open') AS open_nights
    FROM night
    GROUP BY ALL
)
SELECT *, 100 * open_nights / nights AS pct_open,
    100 * sum(open_nights) OVER week / sum(nights) OVER week AS pct_open_7d
FROM days
WINDOW week AS (PARTITION BY city, snapshot_date ORDER BY days_ahead RANGE 6 PRECEDING)
