WITH cited AS (
    SELECT *, count(*) OVER (PARTITION BY contributing_factor) AS citing FROM ${fct_crash_factors}
)
SELECT
    a.contributing_factor AS factor_a,
    b.contributing_factor AS factor_b,
    count(*) AS crash_count,
    count(*) * (SELECT count(DISTINCT collision_id) FROM cited) / (a.citing * b.citing) AS lift,
    avg(${severity}) AS mean_severity
FROM ${stg_collisions}
JOIN cited AS a USING (collision_id)
JOIN cited AS b USING (collision_id)
WHERE factor_a < factor_b
GROUP BY factor_a, factor_b, a.citing, b.citing
