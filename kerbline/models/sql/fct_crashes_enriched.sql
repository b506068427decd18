SELECT collision_id, crash_date, crash_time, lon, lat, segment_id, persons_injured, persons_killed
FROM ${matched_crashes}
