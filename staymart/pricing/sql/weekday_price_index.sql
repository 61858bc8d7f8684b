WITH priced AS (
    SELECT city, snapshot_date, listing_id, calendar_date, ln(min(price)) AS level
    FROM calendar
    WHERE price > 0 AND listing_id IS NOT NULL AND calendar_date IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, level - avg(level) OVER (
        PARTITION BY city, snapshot_date, listing_id, date_trunc('month', calendar_date)) AS deviation
    FROM priced
)
SELECT city, snapshot_date, isodow(calendar_date)::INTEGER AS weekday, count(*) AS nights,
    100 * exp(avg(deviation)) AS price_index
FROM compared
GROUP BY ALL
