WITH counts AS (
    SELECT
        attribute_name, attribute_value, contributing_factor, count(*) AS crash_count, segment_count
    FROM (
        SELECT *, count(*) OVER (PARTITION BY attribute_name, attribute_value) AS segment_count
        FROM ${segment_attributes}
    )
    JOIN ${citations} USING (segment_id)
    GROUP BY ALL
)
FROM ${rounded_rates}
ORDER BY attribute_name, rate_ratio DESC, attribute_value, contributing_factor
