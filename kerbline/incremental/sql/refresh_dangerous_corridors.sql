WITH merged AS ${merged_collisions}
FROM (WITH collisions AS (FROM merged) FROM ${rpt_dangerous_corridors})
LEFT JOIN (
    SELECT DISTINCT segment_id, total_severity_score AS previous_severity_score
    FROM ${rpt_dangerous_corridors}
) USING (segment_id)
