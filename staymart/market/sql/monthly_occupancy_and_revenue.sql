SELECT l.city, l.snapshot_date, neighbourhood_cleansed, strftime(calendar_date, '%Y-%m') AS stay_month,
    count(*) AS nights, count(*) FILTER (state = 'closed') AS closed_nights,
    avg((state = 'closed')::INTEGER) AS occupancy,
    coalesce(sum(c.price) FILTER (state = 'closed'), 0) AS revenue,
    avg(c.price) FILTER (state = 'closed') AS avg_closed_price
FROM night c JOIN listing l ON (l.city, l.snapshot_date, l.id) = (c.city, c.snapshot_date, c.listing_id)
GROUP BY ALL
