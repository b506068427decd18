WITH RECURSIVE ends AS (
    SELECT *, dense_rank() OVER (ORDER BY lon, lat) AS node, ${length_miles} AS cost
    FROM ${segment_ends}
),
arcs AS (
    SELECT one.node AS a, other.node AS b, one.cost
    FROM ends AS one JOIN ends AS other USING (segment_id)
),
reached(node, miles) USING KEY (node) AS (
    SELECT DISTINCT node, 0::double FROM ends WHERE contains(bike_lane, 'protected')
    UNION ALL
    SELECT b, min(changed.miles + cost)
    FROM reached AS changed
    JOIN arcs ON a = changed.node
    LEFT JOIN recurring.reached AS known ON known.node = b
    WHERE changed.miles + cost <= 1 AND (known.miles IS NULL OR changed.miles + cost < known.miles)
    GROUP BY b
)
SELECT segment_id, min(miles) AS distance_miles, total_severity
FROM ends
JOIN ${segment_harm} USING (segment_id)
LEFT JOIN reached USING (node)
GROUP BY ALL
