SELECT dataset, column_name, raw_value, count(*) AS cells, as_date AS value
FROM raw_cells
WHERE kind = 'date'
GROUP BY ALL
