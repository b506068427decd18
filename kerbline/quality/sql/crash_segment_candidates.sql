WITH points AS (SELECT collision_id AS point_id, lon, lat FROM ${stg_collisions}),
lines AS (SELECT segment_id AS line_id, geom, 0.001::double AS radius FROM ${dim_street_segments})
SELECT
    point_id AS collision_id,
    line_id AS segment_id,
    distance AS distance_degrees,
    count(*) OVER (PARTITION BY point_id) AS candidate_count
FROM ${point_line_distances}
