WITH collisions AS (FROM collision_updates WHERE NOT is_deleted),
cited AS (
    SELECT collision_id, crash_date, unnest([*COLUMNS('factor_\d')]) AS contributing_factor
    FROM ${stg_collisions}
    WHERE crash_date IS NOT NULL
)
SELECT window_start, contributing_factor, count(DISTINCT collision_id) AS crash_count
FROM (SELECT *, crash_date - unnest(range(7))::int AS window_start FROM cited)
WHERE contributing_factor <> 'Unspecified'
GROUP BY ALL
