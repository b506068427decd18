WITH ends AS ${segment_ends},
links AS (
    SELECT one.segment_id AS a, other.segment_id AS b
    FROM ends AS one JOIN ends AS other USING (lon, lat, full_street_name)
)
SELECT
    coalesce(label, segment_id) AS corridor_id,
    full_street_name,
    count(*) AS segment_count,
    sum(length_miles) AS miles,
    sum(crash_count)::bigint AS crash_count,
    sum(total_severity)::bigint AS total_severity,
    sum(total_severity) / nullif(miles, 0) AS severity_per_mile
FROM ${segment_harm}
LEFT JOIN ${lowest_linked_node} ON node = segment_id
WHERE full_street_name IS NOT NULL
GROUP BY corridor_id, full_street_name
