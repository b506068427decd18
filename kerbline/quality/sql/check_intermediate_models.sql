WITH crashes AS ${stg_collisions},
matches AS (SELECT *, lon + lat AS crash_point FROM ${int_collisions_geocoded}),
mentions AS ${int_crash_factors_unpivoted},
found AS (
    SELECT 'int_collisions_geocoded', 'not_null', name, value FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM matches)
        ON collision_id, segment_id, crash_point
    )
    UNION ALL
    SELECT 'int_collisions_geocoded', 'unique', 'collision_id', count(collision_id)
    FROM (SELECT collision_id FROM matches GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'int_collisions_geocoded', 'relationships', 'collision_id', count(collision_id)
    FROM matches ANTI JOIN crashes USING (collision_id)
    UNION ALL
    SELECT 'int_collisions_geocoded', 'relationships', 'segment_id', count(segment_id)
    FROM matches ANTI JOIN ${stg_street_segments} USING (segment_id)
    UNION ALL
    SELECT 'int_crash_factors_unpivoted', 'not_null', name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM mentions) ON COLUMNS(*))
    UNION ALL
    SELECT 'int_crash_factors_unpivoted', 'relationships', 'collision_id', count(collision_id)
    FROM mentions ANTI JOIN crashes USING (collision_id)
)
FROM ${check_outcomes}
