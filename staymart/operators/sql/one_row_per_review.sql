SELECT id, min(COLUMNS(* EXCLUDE (id)))
FROM reviews
WHERE id IS NOT NULL
GROUP BY id
