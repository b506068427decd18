SELECT collision_id, min(collision_id) OVER alike AS original_id, count(*) OVER alike AS group_size
FROM (SELECT *, ${minute_of_day} AS minute FROM ${stg_collisions})
WHERE crash_date IS NOT NULL AND minute IS NOT NULL AND (lon <> 0 OR lat <> 0)
WINDOW alike AS (
    PARTITION BY lat, lon, crash_date, minute, factor_1, factor_2, factor_3, factor_4, factor_5,
        persons_injured, persons_killed
)
QUALIFY collision_id > original_id
