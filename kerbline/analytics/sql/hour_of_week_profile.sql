SELECT *, crash_count / sum(crash_count) OVER (PARTITION BY roadway_type) AS share_of_class
FROM (
    SELECT
        roadway_type,
        isodow(crash_date)::int AS day_of_week,
        ${minute_of_day} // 60 AS hour_of_day,
        count(*) AS crash_count,
        count(*) FILTER (${severity} > 0) AS harmful_count,
        sum(${severity})::bigint AS total_severity
    FROM ${matched_crashes}
    WHERE day_of_week IS NOT NULL AND hour_of_day IS NOT NULL
    GROUP BY ALL
)
