WITH crashes AS ${stg_collisions},
segments AS ${stg_street_segments},
found AS (
    SELECT 'stg_collisions', 'not_null', name, value FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM crashes)
        ON collision_id, crash_date, crash_time, lat, lon, persons_injured, persons_killed
    )
    UNION ALL
    SELECT 'stg_collisions', 'unique', 'collision_id', count(collision_id)
    FROM (SELECT collision_id FROM crashes GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_street_segments', 'not_null', 'segment_id', count(*) - count(segment_id)
    FROM segments
    UNION ALL
    SELECT 'stg_street_segments', 'unique', 'segment_id', count(segment_id)
    FROM (SELECT segment_id FROM segments GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_street_segments', 'accepted_values', 'roadway_type', count(DISTINCT roadway_type)
    FROM segments
    WHERE roadway_type NOT IN (
        'street', 'highway', 'bridge', 'tunnel', 'boardwalk', 'path_trail', 'step_street',
        'driveway', 'ramp', 'alley', 'unknown', 'non_physical', 'u_turn', 'ferry_route'
    )
    UNION ALL
    SELECT 'stg_street_segments', 'accepted_values', 'borough', count(DISTINCT borough)
    FROM segments
    WHERE borough NOT IN ('manhattan', 'bronx', 'brooklyn', 'queens', 'staten_island')
    UNION ALL
    SELECT 'stg_street_segments', 'accepted_values', 'bike_lane', count(DISTINCT bike_lane)
    FROM segments
    WHERE bike_lane NOT IN (
        'protected', 'painted', 'sharrow', 'link', 'protected_and_painted', 'painted_and_sharrow',
        'stairs', 'protected_and_sharrow', 'painted_and_protected', 'sharrow_and_protected',
        'sharrow_and_painted'
    )
)
FROM ${check_outcomes}
