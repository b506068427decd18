WITH merged AS ${merged_collisions}
SELECT segment_id, crash_count, harmful_count, total_severity
FROM (WITH collisions AS (FROM merged) FROM ${segment_harm})
WHERE crash_count > 0
