WITH harm AS ${segment_harm},
attributes AS (
    SELECT
        *,
        unnest(['road_class', 'speed_limit', 'bike_lane', 'travel_lanes', 'one_way'])
            AS attribute_name,
        unnest([
            roadway_type, speed_limit::text, bike_lane, number_of_travel_lanes::text, one_way::text
        ]) AS as_text
    FROM harm
)
SELECT
    attribute_name,
    coalesce(as_text, 'none') AS attribute_value,
    count(*) AS segment_count,
    sum(length_miles) AS miles,
    sum(crash_count)::bigint AS crash_count,
    sum(total_severity)::bigint AS total_severity,
    sum(total_severity) / nullif(miles, 0) AS severity_per_mile,
    avg(crash_count) / (SELECT nullif(avg(crash_count), 0) FROM harm) AS rate_ratio
FROM attributes
GROUP BY attribute_name, attribute_value
