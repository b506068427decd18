WITH unmatched AS (FROM ${stg_collisions} ANTI JOIN ${matched_crashes} USING (collision_id)),
points AS (SELECT collision_id AS point_id, lon, lat FROM unmatched),
lines AS (SELECT segment_id AS line_id, geom, 0.05::double AS radius FROM ${dim_street_segments})
SELECT collision_id, line_id AS segment_id, distance AS distance_degrees
FROM unmatched
LEFT JOIN ${nearest_lines} ON point_id = collision_id
