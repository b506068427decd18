SELECT DISTINCT
    segment_id,
    full_street_name,
    crash_count,
    total_severity_score,
    length_miles,
    crash_count / nullif(length_miles, 0) AS crashes_per_mile,
    total_severity_score / nullif(length_miles, 0) AS severity_per_mile
FROM ${rpt_dangerous_corridors}
JOIN (SELECT segment_id, ${length_miles} AS length_miles FROM ${dim_street_segments})
    USING (segment_id)
ORDER BY severity_per_mile DESC NULLS LAST, segment_id
