WITH fatal AS (
    SELECT DISTINCT ON (collision_id) *
    FROM collision_updates
    ANTI JOIN (SELECT collision_id FROM collisions WHERE number_of_persons_killed >= 1)
        USING (collision_id)
    WHERE NOT is_deleted AND number_of_persons_killed >= 1
    ORDER BY update_id
)
SELECT
    collision_id,
    update_id,
    published_at,
    number_of_persons_killed AS persons_killed,
    segment_id,
    full_street_name
FROM fatal
LEFT JOIN (WITH collisions AS (FROM fatal) FROM ${matched_crashes}) USING (collision_id)
