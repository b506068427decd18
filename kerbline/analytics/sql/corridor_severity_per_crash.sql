SELECT *, rank() OVER (ORDER BY total_severity_score DESC) AS severity_rank
FROM (
    SELECT
        segment_id,
        full_street_name,
        roadway_type,
        borough,
        count(*) AS crash_count,
        sum(persons_killed)::bigint AS persons_killed,
        sum(persons_injured)::bigint AS persons_injured,
        sum(${severity})::bigint AS total_severity_score
    FROM ${matched_crashes}
    WHERE ${severity} > 0
    GROUP BY ALL
)
