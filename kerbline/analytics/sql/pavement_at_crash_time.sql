SELECT DISTINCT ON (collision_id)
    collision_id,
    crash.segment_id,
    system_rating,
    rating_tier,
    (crash_date - inspection_time::date)::int AS rating_age_days
FROM ${matched_crashes} AS crash
LEFT JOIN ${pavement_links} AS link
    ON link.segment_id = crash.segment_id
    AND rating_tier IS NOT NULL
    AND inspection_time::date <= crash_date
ORDER BY inspection_time DESC, system_rating
