WITH crashes AS ${stg_collisions},
corners AS ${dim_intersections},
nearest AS (
    SELECT
        intersection_id,
        corners.borough,
        ${severity} AS severity,
        sqrt((crashes.lon - corners.lon) ** 2 + (crashes.lat - corners.lat) ** 2) AS distance
    FROM crashes
    JOIN corners ON crashes.lon BETWEEN corners.lon - 0.0004 AND corners.lon + 0.0004
    WHERE distance <= 0.0003 + 1e-12
    QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY distance, intersection_id) = 1
)
SELECT
    intersection_id,
    borough,
    count(*) AS crash_count,
    sum(severity)::bigint AS total_severity,
    rank() OVER (ORDER BY sum(severity) DESC) AS severity_rank
FROM nearest
GROUP BY intersection_id, borough
