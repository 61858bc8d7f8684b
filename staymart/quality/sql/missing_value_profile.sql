SELECT dataset, city, snapshot_date, column_name, count(*) AS row_count,
    count(*) FILTER (raw_value IS NULL) AS null_cells, count(*) FILTER (is_token) AS token_cells,
    count(*) FILTER (is_lost) AS lost_cells
FROM raw_cells
GROUP BY ALL
