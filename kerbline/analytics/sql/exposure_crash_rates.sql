WITH dated AS (FROM ${matched_crashes} WHERE crash_date IS NOT NULL),
counted AS (
    SELECT
        segment_id,
        nullif(${length_miles}, 0) AS miles,
        daily_volume * (SELECT max(crash_date) - min(crash_date) + 1 FROM dated) / 1e6
            AS million_vehicles
    FROM ${dim_street_segments}
    JOIN ${segment_daily_traffic} USING (segment_id)
)
SELECT
    segment_id,
    million_vehicles,
    count(collision_id) AS crash_count,
    sum(${severity})::bigint AS total_severity,
    crash_count / million_vehicles AS crashes_per_million_vehicles,
    total_severity / million_vehicles AS severity_per_million_vehicles,
    crashes_per_million_vehicles / miles AS crashes_per_million_vehicle_miles
FROM counted
LEFT JOIN dated USING (segment_id)
WHERE million_vehicles > 0
GROUP BY segment_id, million_vehicles, miles
