WITH crashes AS (FROM ${merge_collision_updates} WHERE crash_date IS NOT NULL),
versions AS (
    SELECT *, [segment_id, version_number] AS line_id
    FROM ${segment_states}
    WHERE ${is_driveable}
),
points AS (SELECT collision_id AS point_id, lon, lat FROM crashes),
lines AS (SELECT line_id, geom, 0.001::double AS radius FROM versions)
SELECT DISTINCT ON (collision_id)
    collision_id,
    crash_date,
    segment_id,
    version_number,
    roadway_type,
    number_of_travel_lanes,
    speed_limit,
    one_way,
    bike_lane
FROM ${point_line_distances}
JOIN crashes ON collision_id = point_id
JOIN versions USING (line_id)
WHERE coalesce(valid_from <= crash_date, true) AND coalesce(crash_date < valid_to, true)
ORDER BY round(distance, 15), segment_id
