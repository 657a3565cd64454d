WITH ids AS (
    SELECT released_on, location_id, count(*) AS lines, count(DISTINCT (borough, zone, service_zone)) AS namings
    FROM release_lines GROUP BY ALL
),
lists AS (
    SELECT released_on, coalesce(sum(lines), 0)::bigint AS data_lines,
           coalesce(sum(lines) FILTER (location_id IS NULL), 0)::bigint AS bad_id_lines,
           count(location_id) FILTER (lines > 1) AS repeated_ids,
           count(location_id) FILTER (namings > 1) AS conflicting_ids,
           coalesce(list(location_id) FILTER (location_id IS NOT NULL), [])::bigint[] AS listed,
           coalesce(list(location_id) FILTER (location_id IS NOT NULL AND lines > 1), [])::bigint[] AS repeated
    FROM releases LEFT JOIN ids USING (released_on) GROUP BY ALL
)
SELECT * EXCLUDE (listed, repeated),
       (SELECT count(*) FROM landing_trips
        WHERE list_contains(repeated, pulocationid) OR list_contains(repeated, dolocationid)) AS multiplied_rows,
       (SELECT count(*) FROM landing_trips
        WHERE NOT list_contains(listed, pulocationid) OR NOT list_contains(listed, dolocationid)) AS unlisted_rows,
       repeated_ids = 0 AS accepted
FROM lists
