WITH cells AS (
    SELECT CASE WHEN COLUMNS(* EXCLUDE (city, snapshot_date)) NOT IN ('', 'N/A', 'NaN', 'null', 'NULL')
                THEN COLUMNS(* EXCLUDE (city, snapshot_date)) END,
        city, snapshot_date
    FROM raw_reviews
)
SELECT * FROM cells
