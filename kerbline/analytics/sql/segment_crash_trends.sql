WITH dated AS (
    SELECT segment_id, collision_id, year(crash_date) AS crash_year
    FROM ${matched_crashes}
    WHERE crash_date IS NOT NULL
),
yearly AS (
    SELECT segment_id, crash_year, count(collision_id) AS crashes
    FROM (
        SELECT
            segment_id,
            unnest((SELECT generate_series(min(crash_year), max(crash_year)) FROM dated))
                AS crash_year
        FROM (SELECT DISTINCT segment_id FROM dated)
    )
    LEFT JOIN dated USING (segment_id, crash_year)
    GROUP BY ALL
)
SELECT
    segment_id,
    sum(crashes)::bigint AS crash_count,
    if(count(*) > 1, regr_slope(crashes, crash_year), NULL) AS yearly_slope,
    last(crash_year ORDER BY crashes, crash_year)::int AS peak_year,
    max(crashes) AS peak_count,
    arg_max(crashes, crash_year) AS latest_count
FROM yearly
GROUP BY segment_id
