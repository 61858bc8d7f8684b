SELECT dataset, column_name, raw_value, count(*) AS cells,
    CASE WHEN NOT is_token THEN
        CASE lower(as_text) WHEN 't' THEN 'true' WHEN 'f' THEN 'false' ELSE lower(as_text) END
    END AS value
FROM raw_cells
WHERE kind = 'flag'
GROUP BY ALL
