WITH strata AS (
    SELECT
        bike_lane,
        [borough, roadway_type, speed_limit::text, number_of_travel_lanes::text]::text AS stratum,
        count(*) AS n,
        sum(crash_count) AS a
    FROM ${segment_harm}
    GROUP BY ALL
),
plain AS (SELECT stratum, n AS m, a AS b FROM strata WHERE bike_lane IS NULL)
SELECT
    bike_lane,
    sum(n)::bigint AS segment_count,
    sum(a)::bigint AS crash_count,
    sum(a) / sum(n) / (SELECT nullif(sum(b) / sum(m), 0) FROM plain) AS crude_ratio,
    sum(a * m / (n + m)) / nullif(sum(b * n / (n + m)), 0) AS adjusted_ratio
FROM strata
LEFT JOIN plain USING (stratum)
WHERE bike_lane IS NOT NULL
GROUP BY bike_lane
