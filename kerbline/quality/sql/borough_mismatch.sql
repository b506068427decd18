WITH pairs AS (
    SELECT
        coalesce(on_map, 'unknown') AS segment_borough,
        coalesce(${borough_key}, 'unknown') AS reported_borough,
        count(*) AS crash_count
    FROM (SELECT borough AS on_map, reported_borough AS borough FROM ${matched_crashes})
    GROUP BY ALL
)
SELECT
    *,
    crash_count / sum(crash_count) OVER (PARTITION BY segment_borough) AS share,
    nullif(segment_borough, 'unknown') = nullif(reported_borough, 'unknown') AS agrees
FROM pairs
