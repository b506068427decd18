WITH sites AS (
    SELECT lon, lat, min(collision_id) AS site, count(*) AS crashes, sum(${severity}) AS severity
    FROM ${matched_crashes}
    WHERE ${severity} > 0
    GROUP BY ALL
),
neighbours AS (
    SELECT one.site AS a, other.site AS b, other.crashes
    FROM sites AS one
    JOIN sites AS other ON other.lon BETWEEN one.lon - 0.0004 AND one.lon + 0.0004
    WHERE sqrt((one.lon - other.lon) ** 2 + (one.lat - other.lat) ** 2) <= 0.0003 + 1e-12
),
cores AS (SELECT a FROM neighbours GROUP BY a HAVING sum(crashes) >= 10),
links AS (FROM neighbours WHERE a IN (FROM cores) AND b IN (FROM cores)),
members AS (
    SELECT a AS site, min(label) AS cluster_id, bool_or(a = b) AS is_core
    FROM neighbours JOIN ${lowest_linked_node} ON node = b
    GROUP BY a
)
SELECT
    cluster_id,
    sum(crashes) FILTER (is_core)::bigint AS core_count,
    sum(crashes)::bigint AS crash_count,
    sum(severity)::bigint AS total_severity,
    weighted_avg(lon, crashes) AS center_lon,
    weighted_avg(lat, crashes) AS center_lat
FROM members JOIN sites USING (site)
GROUP BY cluster_id
