-- Every driveable segment with its length and the totals of its crashes.
SELECT
    driveable.*,
    coalesce(${length_miles}, 0) AS length_miles,
    coalesce(crashes, 0) AS crash_count,
    coalesce(harmful, 0) AS harmful_count,
    coalesce(severity, 0)::bigint AS total_severity
FROM ${dim_street_segments} AS driveable
LEFT JOIN (
    SELECT
        segment_id,
        count(*) AS crashes,
        count(*) FILTER (${severity} > 0) AS harmful,
        sum(${severity}) AS severity
    FROM ${matched_crashes}
    GROUP BY segment_id
) USING (segment_id)
