WITH cited AS ${citations}
SELECT
    attribute_name,
    attribute_value,
    contributing_factor,
    crash_count,
    value_crash_count,
    network_share,
    value_crash_count * network_share AS expected_count,
    crash_count / expected_count AS overrepresentation,
    rank() OVER (PARTITION BY attribute_name, attribute_value ORDER BY crash_count DESC)
        AS citation_rank
FROM ${rpt_factor_contributions}
JOIN (
    SELECT attribute_name, attribute_value, count(DISTINCT collision_id) AS value_crash_count
    FROM cited JOIN ${segment_attributes} USING (segment_id)
    GROUP BY ALL
) USING (attribute_name, attribute_value)
JOIN (
    SELECT
        contributing_factor,
        count(*) / (SELECT count(DISTINCT collision_id) FROM cited) AS network_share
    FROM cited
    GROUP BY contributing_factor
) USING (contributing_factor)
