WITH sorted AS (
    SELECT city, snapshot_date, list(price ORDER BY price) AS prices FROM calendar WHERE price > 0 GROUP BY ALL
)
SELECT city, snapshot_date, prices[ceil(len(prices) / 4)::BIGINT] / 4 AS lower_limit,
    prices[ceil(3 * len(prices) / 4)::BIGINT] * 4 AS upper_limit
FROM sorted
