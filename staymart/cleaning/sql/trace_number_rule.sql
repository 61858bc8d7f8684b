SELECT dataset, column_name, raw_value, count(*) AS cells,
    CASE kind WHEN 'integer' THEN TRY_CAST(trunc(as_number) AS INTEGER) ELSE as_number END AS value
FROM raw_cells
WHERE kind IN ('number', 'integer')
GROUP BY ALL
