WITH items AS (SELECT snapshot, name, rtrim(base_url, '/') AS base, unnest(files) AS file FROM city_manifest)
SELECT name || '_' || snapshot || '_' || file AS file_name, base || '/' || snapshot || '/data/' || file AS url,
    min(CASE WHEN file ILIKE '%listings%' THEN 'listings' WHEN file ILIKE '%calendar%' THEN 'calendar'
        WHEN file ILIKE '%reviews%' THEN 'reviews' ELSE 'other' END) AS dataset
FROM items
WHERE snapshot != '' AND name != '' AND base != '' AND file IS NOT NULL
GROUP BY ALL
