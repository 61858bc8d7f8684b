SELECT dataset, column_name, raw_value, CASE WHEN NOT is_token THEN as_text END AS value
FROM raw_cells
WHERE kind = 'text'
