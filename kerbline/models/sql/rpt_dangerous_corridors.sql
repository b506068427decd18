WITH per_factor AS (
    SELECT DISTINCT
        segment_id,
        full_street_name,
        roadway_type,
        speed_limit,
        bike_lane,
        count(DISTINCT collision_id) FILTER (severity > 0) OVER segment AS crash_count,
        (sum(severity) OVER segment)::bigint AS total_severity_score,
        contributing_factor,
        count(*) OVER (PARTITION BY segment_id, contributing_factor) AS factor_crash_count
    FROM ${citations}
    WINDOW segment AS (PARTITION BY segment_id)
)
SELECT
    * EXCLUDE (contributing_factor, factor_crash_count),
    (
        SELECT 1 + count(*)
        FROM per_factor AS rival
        WHERE rival.segment_id = own.segment_id
            AND rival.factor_crash_count > own.factor_crash_count
    ) AS factor_rank,
    contributing_factor,
    factor_crash_count
FROM per_factor AS own
WHERE crash_count > 0 AND factor_rank <= 3
ORDER BY total_severity_score DESC, segment_id, factor_rank, contributing_factor
