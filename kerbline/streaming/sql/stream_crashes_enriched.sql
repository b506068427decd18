WITH collisions AS (FROM ${newest_updates} WHERE NOT is_deleted)
SELECT collision_id, update_id, facts.* EXCLUDE (collision_id)
FROM ${fct_crashes_enriched} AS facts
JOIN collisions USING (collision_id)
