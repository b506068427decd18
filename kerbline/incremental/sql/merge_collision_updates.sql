WITH merged AS ${merged_collisions}
SELECT restaged.*, update_id AS last_update_id
FROM (WITH collisions AS (FROM merged) FROM ${stg_collisions}) AS restaged
JOIN merged USING (collision_id)
