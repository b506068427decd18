-- Staged crashes with the attributes of their nearest driveable segment.
WITH staged AS ${stg_collisions},
driveable AS ${dim_street_segments},
points AS (SELECT collision_id AS point_id, lon, lat FROM staged),
lines AS (SELECT segment_id AS line_id, geom, 0.001::double AS radius FROM driveable)
SELECT staged.* RENAME (borough AS reported_borough), driveable.* EXCLUDE (geom), distance
FROM ${nearest_lines}
JOIN staged ON collision_id = point_id
JOIN driveable ON segment_id = line_id
