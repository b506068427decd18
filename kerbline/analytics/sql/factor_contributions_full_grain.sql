WITH designs AS (
    SELECT
        segment_id,
        coalesce(speed_limit::text, 'unknown') AS speed_limit,
        coalesce(bike_lane, 'none') AS bike_lane,
        roadway_type AS road_class,
        count(*) OVER (PARTITION BY speed_limit, bike_lane, roadway_type) AS segment_count
    FROM ${dim_street_segments}
),
counts AS (
    SELECT
        designs.speed_limit,
        designs.bike_lane,
        road_class,
        contributing_factor,
        count(*) AS crash_count,
        segment_count
    FROM designs
    JOIN ${citations} USING (segment_id)
    GROUP BY ALL
)
FROM ${rounded_rates}
