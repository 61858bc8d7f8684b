WITH around AS (
    SELECT event_id, price, coalesce(available = 'true', false)::INTEGER AS is_open,
        calendar_date BETWEEN start_date AND coalesce(end_date, start_date) AS during
    FROM city_events e
    LEFT JOIN calendar c ON c.city = e.city AND price > 0
        AND calendar_date BETWEEN start_date - 14 AND coalesce(end_date, start_date) + 14
    WHERE coalesce(end_date, start_date) >= start_date
)
SELECT event_id, count(*) FILTER (during) AS event_rows, count(*) FILTER (NOT during) AS baseline_rows,
    avg(price) FILTER (during) AS event_price, avg(price) FILTER (NOT during) AS baseline_price,
    event_price / baseline_price AS price_ratio,
    avg(is_open) FILTER (during) AS event_open_share, avg(is_open) FILTER (NOT during) AS baseline_open_share
FROM around
GROUP BY event_id
