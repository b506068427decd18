SELECT *, rank() OVER (PARTITION BY borough ORDER BY total_severity DESC) AS borough_rank
FROM (
    SELECT
        borough,
        full_street_name,
        count(*) AS segment_count,
        sum(length_miles) AS miles,
        sum(crash_count)::bigint AS crash_count,
        sum(total_severity)::bigint AS total_severity
    FROM ${segment_harm}
    WHERE borough IS NOT NULL AND full_street_name IS NOT NULL
    GROUP BY ALL
)
QUALIFY total_severity > 0 AND borough_rank <= 20
