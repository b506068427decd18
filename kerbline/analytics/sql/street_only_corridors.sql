WITH streets AS (
    SELECT * EXCLUDE (roadway_type) FROM ${rpt_dangerous_corridors} WHERE roadway_type = 'street'
)
FROM (
    SELECT segment_id, rank() OVER (ORDER BY total_severity_score DESC) AS street_rank
    FROM (SELECT DISTINCT segment_id, total_severity_score FROM streets)
)
JOIN streets USING (segment_id)
ORDER BY street_rank, segment_id, factor_rank, contributing_factor
