WITH unplaced AS (
    FROM collisions
    WHERE latitude IS NULL OR longitude IS NULL OR (latitude = 0 AND longitude = 0)
),
named AS (
    SELECT DISTINCT collision_id, ${street_key} AS street_key
    FROM (SELECT collision_id, unnest([on_street_name, cross_street_name]) AS street FROM unplaced)
),
corners AS (
    SELECT DISTINCT intersection_id, lon, lat, ${street_key} AS street_key
    FROM (SELECT *, unnest(street_names) AS street FROM ${dim_intersections})
),
candidates AS (
    SELECT collision_id, intersection_id, lon, lat
    FROM named JOIN corners USING (street_key)
    GROUP BY ALL
    HAVING count(*) = 2
)
SELECT
    collision_id,
    count(intersection_id) AS candidate_count,
    if(candidate_count = 1, min(intersection_id), NULL) AS intersection_id,
    if(candidate_count = 1, min(lon), NULL) AS lon,
    if(candidate_count = 1, min(lat), NULL) AS lat
FROM unplaced
LEFT JOIN candidates USING (collision_id)
GROUP BY collision_id
