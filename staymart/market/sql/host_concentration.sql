WITH portfolios AS (
    SELECT city, snapshot_date, count(*) AS size, count(*) / sum(count(*)) OVER snapshot AS share,
        row_number() OVER (snapshot ORDER BY count(*) DESC) AS place
    FROM listing
    WHERE host_id IS NOT NULL
    GROUP BY city, snapshot_date, host_id
    WINDOW snapshot AS (PARTITION BY city, snapshot_date)
)
SELECT city, snapshot_date, sum(size)::BIGINT AS listings, count(*) AS hosts,
    count(*) FILTER (size > 1) AS multi_hosts, coalesce(sum(share) FILTER (size > 1), 0) AS multi_share,
    sum(share) FILTER (place <= 10) AS top10_share, sum(share * share) AS concentration
FROM portfolios
GROUP BY ALL
