WITH drawn AS (
    SELECT *, ${street_key} AS street_key, ${line_pieces} AS pieces
    FROM (SELECT *, full_street_name AS street FROM ${dim_street_segments})
),
originals AS (
    SELECT min(segment_id) AS segment_id, street_key
    FROM drawn
    WHERE street_key IS NOT NULL AND len(pieces) = 1
    GROUP BY street_key, least(pieces[1], list_reverse(pieces[1]))
),
joints AS (
    SELECT
        lon,
        lat,
        street_key,
        count(bike_lane) NOT IN (0, count(*)) AS bike_lane_ends,
        count(DISTINCT speed_limit) > 1 AS speed_limit_changes,
        count(DISTINCT number_of_travel_lanes) > 1 AS lane_count_changes
    FROM ${segment_ends}
    JOIN originals USING (segment_id)
    GROUP BY lon, lat, street_key
    HAVING bike_lane_ends OR speed_limit_changes OR lane_count_changes
),
nearby AS (
    SELECT joints.lon, joints.lat, street_key, ${severity} AS severity
    FROM joints
    JOIN ${stg_collisions} AS crash ON crash.lon BETWEEN joints.lon - 0.0004 AND joints.lon + 0.0004
    WHERE sqrt((crash.lon - joints.lon) ** 2 + (crash.lat - joints.lat) ** 2) <= 0.0003 + 1e-12
)
SELECT
    joints.*, count(severity) AS crash_count, coalesce(sum(severity), 0)::bigint AS total_severity
FROM joints
LEFT JOIN nearby USING (lon, lat, street_key)
GROUP BY ALL
