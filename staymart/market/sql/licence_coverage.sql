WITH stated AS (SELECT *, regexp_matches(license, '[0-9]') AS is_number FROM listing)
SELECT city, snapshot_date, neighbourhood_cleansed, count(*) FILTER (is_number) AS licensed,
    count(DISTINCT license) FILTER (is_number) AS licences, count(license) - licensed AS placeholders,
    count(*) - count(license) AS unstated, licensed / count(*) AS licensed_share
FROM stated
GROUP BY city, snapshot_date, neighbourhood_cleansed
