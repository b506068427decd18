WITH points AS (SELECT collision_id AS point_id, lon, lat FROM ${stg_collisions}),
lines AS (
    SELECT segment_id AS line_id, geom, 0.001::double AS radius
    FROM ${merge_street_edits}
    WHERE is_current AND ${is_driveable}
)
SELECT
    coalesce(collision_id, point_id) AS collision_id,
    segment_id AS old_segment_id,
    line_id AS new_segment_id,
    CASE
        WHEN segment_id IS NULL THEN 'gained'
        WHEN line_id IS NULL THEN 'lost'
        ELSE 'moved'
    END AS change_kind
FROM ${int_collisions_geocoded}
FULL JOIN ${nearest_lines} ON point_id = collision_id
WHERE segment_id IS DISTINCT FROM line_id
