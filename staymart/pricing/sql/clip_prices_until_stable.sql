WITH RECURSIVE kept(city, snapshot_date, price, rounds) AS (
    SELECT city, snapshot_date, price, 0 FROM calendar WHERE price > 0
    UNION ALL
    SELECT city, snapshot_date, price, rounds + 1
    FROM (
        SELECT *, min(price) OVER snapshot < max(price) OVER snapshot
            AND abs(ln(price) - avg(ln(price)) OVER snapshot) > 3 * stddev_pop(ln(price)) OVER snapshot AS far
        FROM kept
        WINDOW snapshot AS (PARTITION BY city, snapshot_date)
    )
    QUALIFY NOT far AND bool_or(far) OVER (PARTITION BY city, snapshot_date)
)
SELECT city, snapshot_date, rounds, count(*) AS kept_rows,
    max(count(*)) OVER snapshot - count(*) AS dropped_rows,
    min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM kept
GROUP BY city, snapshot_date, rounds
WINDOW snapshot AS (PARTITION BY city, snapshot_date)
QUALIFY rounds = max(rounds) OVER snapshot
