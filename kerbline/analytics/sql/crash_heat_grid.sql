SELECT
    floor(lon * 500)::bigint + east AS cell_x,
    floor(lat * 500)::bigint + north AS cell_y,
    count(*) FILTER (east = 0 AND north = 0) AS crash_count,
    sum(if(east = 0 AND north = 0, ${severity}, 0))::bigint AS total_severity,
    sum(${severity} * [4, 2, 1][1 + abs(east) + abs(north)]) / 16 AS smoothed_severity
FROM (
    SELECT *, unnest([-1, 0, 1]) AS north
    FROM (SELECT *, unnest([-1, 0, 1]) AS east FROM ${matched_crashes})
)
GROUP BY ALL
