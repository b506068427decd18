WITH cited AS ${citations},
per_segment AS (
    SELECT
        attribute_name,
        attribute_value,
        contributing_factor,
        count(collision_id) * (SELECT count(*) FROM ${dim_street_segments})
            / (SELECT count(DISTINCT collision_id) FROM cited) AS ratio
    FROM ${rpt_factor_contributions}
    JOIN ${segment_attributes} USING (attribute_name, attribute_value)
    LEFT JOIN cited USING (segment_id, contributing_factor)
    GROUP BY attribute_name, attribute_value, contributing_factor, segment_id
)
SELECT
    attribute_name,
    attribute_value,
    contributing_factor,
    count(*) AS segment_count,
    avg(ratio) AS rate_ratio,
    stddev_samp(ratio) / sqrt(count(*)) AS standard_error,
    if(segment_count > 1, greatest(rate_ratio - 1.96 * standard_error, 0), NULL) AS ratio_low,
    rate_ratio + 1.96 * standard_error AS ratio_high
FROM per_segment
GROUP BY attribute_name, attribute_value, contributing_factor
