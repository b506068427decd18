WITH segments AS ${dim_street_segments},
corners AS ${dim_intersections},
facts AS (SELECT *, lon + lat AS crash_point FROM ${fct_crashes_enriched}),
factors AS ${fct_crash_factors},
found AS (
    SELECT 'dim_street_segments', 'not_null', name, value FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM segments)
        ON segment_id, roadway_type, full_street_name
    )
    UNION ALL
    SELECT 'dim_street_segments', 'unique', 'segment_id', count(segment_id)
    FROM (SELECT segment_id FROM segments GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_street_segments', 'accepted_values', 'roadway_type', count(DISTINCT roadway_type)
    FROM segments WHERE NOT ${is_driveable}
    UNION ALL
    SELECT 'dim_intersections', 'not_null', name, value FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM corners)
        ON intersection_id, lon, lat, street_names
    )
    UNION ALL
    SELECT 'dim_intersections', 'unique', 'intersection_id', count(intersection_id)
    FROM (SELECT intersection_id FROM corners GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_crashes_enriched', 'not_null', name, value FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (lon, lat))) FROM facts) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'fct_crashes_enriched', 'unique', 'collision_id', count(collision_id)
    FROM (SELECT collision_id FROM facts GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_crashes_enriched', 'relationships', 'segment_id', count(segment_id)
    FROM facts ANTI JOIN segments USING (segment_id)
    UNION ALL
    SELECT 'fct_crash_factors', 'not_null', name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM factors) ON COLUMNS(*))
    UNION ALL
    SELECT 'fct_crash_factors', 'relationships', 'collision_id', count(collision_id)
    FROM factors ANTI JOIN ${stg_collisions} USING (collision_id)
)
FROM ${check_outcomes}
