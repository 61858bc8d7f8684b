SELECT city, snapshot_date, id, min(COLUMNS(* EXCLUDE (city, snapshot_date, id)))
FROM listings
WHERE id IS NOT NULL
GROUP BY city, snapshot_date, id
