SELECT dataset, column_name, raw_value, count(*) AS cells,
    min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot
FROM raw_cells
WHERE is_lost AND kind IN ('number', 'integer', 'price', 'date')
GROUP BY ALL
