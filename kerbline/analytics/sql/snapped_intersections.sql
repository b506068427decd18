WITH ends AS (SELECT *, dense_rank() OVER (ORDER BY lon, lat) AS node FROM ${segment_ends}),
links AS (
    SELECT DISTINCT one.node AS a, other.node AS b
    FROM ends AS one
    JOIN ends AS other ON other.lon BETWEEN one.lon - 0.00003 AND one.lon + 0.00003
    WHERE sqrt((one.lon - other.lon) ** 2 + (one.lat - other.lat) ** 2) <= 0.00002 + 1e-12
)
SELECT
    arg_min(lon, node) AS lon,
    arg_min(lat, node) AS lat,
    count(DISTINCT node) AS point_count,
    count(DISTINCT segment_id) AS segment_count,
    count(DISTINCT full_street_name) AS name_count
FROM ends
JOIN ${lowest_linked_node} USING (node)
GROUP BY label
HAVING name_count >= 2
