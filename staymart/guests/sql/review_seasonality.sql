WITH counts AS (
    SELECT city, date_trunc('month', review_date)::DATE AS month, count(*) AS found
    FROM review
    WHERE review_date IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT city, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM counts
    GROUP BY city
),
filled AS (SELECT city, month, coalesce(found, 0) AS n FROM months LEFT JOIN counts USING (city, month))
SELECT city, strftime(month, '%Y-%m') AS review_month, n AS reviews,
    lag(n, 12) OVER (PARTITION BY city ORDER BY month) AS reviews_year_before,
    CASE WHEN count(*) OVER past = 12 THEN n / nullif(avg(n) OVER past, 0) END AS seasonal_index
FROM filled
WINDOW past AS (PARTITION BY city ORDER BY month ROWS 11 PRECEDING)
