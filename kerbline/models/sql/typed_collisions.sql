-- Every crash report under the staged names and types.
SELECT
    collision_id,
    ${parsed_crash_date} AS crash_date,
    nullif(crash_time, '') AS crash_time,
    latitude AS lat,
    longitude AS lon,
    nullif(borough, '') AS borough,
    nullif(COLUMNS('contributing_factor_vehicle_(\d)'), '') AS 'factor_\1',
    COLUMNS('number_of_(persons_\w+)') AS '\1'
FROM collisions
