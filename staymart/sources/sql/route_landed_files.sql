WITH parts AS (
    SELECT *, regexp_extract(file_name, '(?s)^(.*?)_(\d{4}-\d\d-\d\d)_(.*)$', ['city', 'day', 'file']) AS part
    FROM landed_files
),
names AS (
    SELECT *, part.city != '' AND part.file != '' AND TRY_CAST(part.day AS DATE) >= '0001-01-01' AS valid
    FROM parts
)
SELECT delivery_id, file_name, CASE WHEN valid THEN part.city END AS city,
    CASE WHEN valid THEN TRY_CAST(part.day AS DATE) END AS snapshot_date,
    CASE WHEN valid THEN
        CASE WHEN part.file ILIKE '%listings%' THEN 'listings' WHEN part.file ILIKE '%calendar%' THEN 'calendar'
        WHEN part.file ILIKE '%reviews%' THEN 'reviews' ELSE 'other' END
    END AS dataset,
    file_name LIKE '%.gz' AS compressed, octet_length(content) AS size_bytes,
    row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, delivery_id DESC) = 1 AS is_current
FROM names
