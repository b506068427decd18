WITH points AS (SELECT collision_id AS point_id, lon, lat FROM ${stg_collisions}),
lines AS (SELECT segment_id AS line_id, geom, 0.002::double AS radius FROM ${dim_street_segments}),
radii AS (SELECT unnest([100, 250, 500, 1000, 2000]) AS radius_microdegrees),
reached AS (
    SELECT radius_microdegrees, point_id, count(*) AS segments
    FROM ${point_line_distances}
    JOIN radii ON distance <= radius_microdegrees / 1e6
    GROUP BY ALL
)
SELECT
    radius_microdegrees,
    count(point_id) AS matched_count,
    count(*) FILTER (segments > 1) AS ambiguous_count,
    count(point_id) / (SELECT nullif(count(*), 0) FROM points) AS matched_share
FROM radii
LEFT JOIN reached USING (radius_microdegrees)
GROUP BY radius_microdegrees
