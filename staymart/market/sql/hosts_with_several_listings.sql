SELECT host_id, count(DISTINCT id) AS listings
FROM listings
WHERE host_id IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT id) > 1
