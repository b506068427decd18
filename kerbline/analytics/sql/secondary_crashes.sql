SELECT
    collision_id,
    segment_id,
    lag(collision_id) OVER in_time AS previous_collision_id,
    try_cast(date_diff('minute', lag(moment) OVER in_time, moment) AS int) AS gap_minutes
FROM (SELECT *, crash_date + to_minutes(${minute_of_day}) AS moment FROM ${matched_crashes})
WHERE moment IS NOT NULL
WINDOW in_time AS (PARTITION BY segment_id ORDER BY moment, collision_id)
QUALIFY gap_minutes <= 60
