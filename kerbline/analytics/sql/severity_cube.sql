SELECT
    coalesce(place, 'all') AS borough,
    coalesce(class, 'all') AS roadway_type,
    coalesce(period, 'all') AS crash_year,
    count(*) AS crash_count,
    count(DISTINCT segment_id) AS segment_count,
    sum(coalesce(persons_killed, 0))::bigint AS persons_killed,
    sum(coalesce(persons_injured, 0))::bigint AS persons_injured,
    sum(${severity})::bigint AS total_severity
FROM (
    SELECT
        *,
        coalesce(borough, 'unknown') AS place,
        roadway_type AS class,
        coalesce(year(crash_date)::text, 'unknown') AS period
    FROM ${matched_crashes}
)
GROUP BY CUBE (place, class, period)
HAVING count(*) > 0
