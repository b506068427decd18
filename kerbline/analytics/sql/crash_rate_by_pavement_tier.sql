SELECT
    *,
    crash_count / segment_count AS crash_rate,
    crash_rate * sum(segment_count) OVER class / nullif(sum(crash_count) OVER class, 0)
        AS rate_ratio
FROM (
    SELECT
        roadway_type,
        coalesce(rating_tier, 'unrated') AS rating_tier,
        count(*) AS segment_count,
        sum(crash_count)::bigint AS crash_count,
        sum(total_severity)::bigint AS total_severity
    FROM ${segment_harm}
    LEFT JOIN ${link_pavement_spatial} USING (segment_id)
    GROUP BY ALL
)
WINDOW class AS (PARTITION BY roadway_type)
