SELECT dataset, column_name, raw_value, count(*) AS cells, as_price AS value
FROM raw_cells
WHERE kind = 'price'
GROUP BY ALL
