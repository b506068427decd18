SELECT
    crash_year,
    outcome,
    count(*) AS crash_count,
    sum(coalesce(persons_injured, 0))::bigint AS persons_injured,
    sum(coalesce(persons_killed, 0))::bigint AS persons_killed,
    count(*) / sum(count(*)) OVER (PARTITION BY crash_year) AS share_of_year
FROM (
    SELECT
        *,
        coalesce(year(crash_date), 0)::int AS crash_year,
        CASE
            WHEN lon IS NULL OR lat IS NULL THEN 'no_position'
            WHEN lon = 0 AND lat = 0 THEN 'zero_position'
            WHEN collision_id NOT IN (SELECT collision_id FROM ${matched_crashes})
                THEN 'off_network'
            WHEN collision_id NOT IN (SELECT collision_id FROM ${fct_crash_factors})
                THEN 'no_factor'
            ELSE 'usable'
        END AS outcome
    FROM ${typed_collisions}
)
GROUP BY crash_year, outcome
