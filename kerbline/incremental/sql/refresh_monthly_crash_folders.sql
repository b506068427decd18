WITH merged AS ${merged_collisions},
versions AS (
    SELECT *, false AS is_after FROM ${fct_crashes_enriched}
    UNION ALL
    SELECT *, true FROM (WITH collisions AS (FROM merged) FROM ${fct_crashes_enriched})
)
SELECT
    coalesce(strftime(crash_date, '%Y-%m'), 'unknown') AS crash_month,
    count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    bool_or(collision_id IN (SELECT collision_id FROM collision_updates)) AS is_rewritten
FROM versions
GROUP BY crash_month
