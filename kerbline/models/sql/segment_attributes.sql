-- Each driveable segment once per known value of the three reported attributes.
UNPIVOT (
    SELECT segment_id, bike_lane, speed_limit::text AS speed_limit, roadway_type AS road_class
    FROM ${dim_street_segments}
)
ON bike_lane, speed_limit, road_class
INTO NAME attribute_name VALUE attribute_value
