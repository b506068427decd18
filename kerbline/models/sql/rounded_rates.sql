-- The rows of counts(crash_count, segment_count) with their rates, rounded half up in integers.
SELECT
    * EXCLUDE (all_crashes, all_segments),
    (20000 * crash_count + segment_count) // (2 * segment_count) / 10000 AS crash_rate,
    (20000 * all_crashes + all_segments) // (2 * all_segments) / 10000 AS baseline_rate,
    (200 * crash_count * all_segments + segment_count * all_crashes)
        // (2 * segment_count * all_crashes) / 100 AS rate_ratio
FROM (
    SELECT
        *,
        (SELECT count(DISTINCT collision_id)::hugeint FROM ${citations}) AS all_crashes,
        (SELECT count(*)::hugeint FROM ${dim_street_segments}) AS all_segments
    FROM counts
)
