WITH RECURSIVE holders AS (
    SELECT DISTINCT host_id, license FROM listings WHERE host_id IS NOT NULL AND regexp_matches(license, '[0-9]')
),
links AS (SELECT DISTINCT a.host_id, b.host_id AS other FROM holders a JOIN holders b USING (license)),
reached(host_id, other) AS (
    SELECT DISTINCT host_id, host_id FROM listings WHERE host_id IS NOT NULL
    UNION
    SELECT reached.host_id, links.other FROM reached JOIN links ON links.host_id = reached.other
),
members AS (SELECT host_id, min(other) AS operator_id FROM reached GROUP BY host_id),
sizes AS (
    SELECT operator_id, count(DISTINCT host_id) AS operator_hosts, count(DISTINCT id) AS operator_listings
    FROM members JOIN listings USING (host_id)
    GROUP BY operator_id
)
SELECT host_id, operator_id, operator_hosts, operator_listings FROM members JOIN sizes USING (operator_id)
