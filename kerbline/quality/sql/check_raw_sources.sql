WITH offending(source_table, column_name, check_name, found) AS (
    SELECT 'collisions', 'collision_id', 'unique', list(collision_id::text)
    FROM (FROM collisions QUALIFY count(collision_id) OVER (PARTITION BY collision_id) > 1)
    UNION ALL
    SELECT 'collisions', 'latitude', 'not_null', list(NULL)
    FROM collisions WHERE latitude IS NULL
    UNION ALL
    SELECT 'collisions', 'longitude', 'not_null', list(NULL)
    FROM collisions WHERE longitude IS NULL
    UNION ALL
    SELECT 'street_segments', 'physicalid', 'unique', list(physicalid::text)
    FROM (FROM street_segments QUALIFY count(physicalid) OVER (PARTITION BY physicalid) > 1)
    UNION ALL
    SELECT 'street_segments', 'physicalid', 'not_null', list(NULL)
    FROM street_segments WHERE physicalid IS NULL
    UNION ALL
    SELECT 'street_segments', 'geom', 'not_null', list(NULL)
    FROM street_segments WHERE geom IS NULL
    UNION ALL
    SELECT 'street_segments', 'rw_type', 'accepted_values', list(rw_type::text)
    FROM street_segments WHERE rw_type NOT BETWEEN 1 AND 14
    UNION ALL
    SELECT 'street_segments', 'boroughcod', 'accepted_values', list(boroughcod::text)
    FROM street_segments WHERE boroughcod NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'street_segments', 'bike_lane', 'accepted_values', list(bike_lane::text)
    FROM street_segments WHERE bike_lane NOT BETWEEN 1 AND 11
    UNION ALL
    SELECT 'street_segments', 'trafdir', 'accepted_values', list(trafdir)
    FROM street_segments WHERE trafdir NOT IN ('FT', 'TF', 'TW', 'NV')
    UNION ALL
    SELECT 'pavement_ratings', 'the_geom', 'not_null', list(NULL)
    FROM pavement_ratings WHERE the_geom IS NULL
    UNION ALL
    SELECT 'pavement_ratings', 'oftcode', 'not_null', list(NULL)
    FROM pavement_ratings WHERE oftcode IS NULL
    UNION ALL
    SELECT 'traffic_counts', 'physicalid', 'not_null', list(NULL)
    FROM traffic_counts WHERE physicalid IS NULL
    UNION ALL
    SELECT 'traffic_counts', 'physicalid', 'relationships', list(physicalid::text)
    FROM traffic_counts ANTI JOIN street_segments USING (physicalid) WHERE physicalid IS NOT NULL
)
SELECT
    * EXCLUDE (found),
    coalesce(len(found), 0) AS failing_rows,
    coalesce(len(list_distinct(found)), 0) AS failing_values,
    failing_rows = 0 AS passed
FROM offending
