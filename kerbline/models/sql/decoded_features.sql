-- The raw centerline rows in features, decoded. Each list gives the labels of codes 1, 2, 3, ...
SELECT
    physicalid AS segment_id,
    * EXCLUDE (
        physicalid, geom, rw_type, number_tra, posted_spe, trafdir, full_stree, boroughcod,
        bike_lane
    ),
    ${valid_line} AS geom,
    [
        'street', 'highway', 'bridge', 'tunnel', 'boardwalk', 'path_trail', 'step_street',
        'driveway', 'ramp', 'alley', 'unknown', 'non_physical', 'u_turn', 'ferry_route'
    ][greatest(rw_type, 0)] AS roadway_type,
    number_tra AS number_of_travel_lanes,
    posted_spe AS speed_limit,
    MAP {'FT': true, 'TF': true, 'TW': false}[trafdir] AS one_way,
    nullif(full_stree, '') AS full_street_name,
    [
        'manhattan', 'bronx', 'brooklyn', 'queens', 'staten_island'
    ][greatest(boroughcod, 0)] AS borough,
    [
        'protected', 'painted', 'sharrow', 'link', 'protected_and_painted', 'painted_and_sharrow',
        'stairs', 'protected_and_sharrow', 'painted_and_protected', 'sharrow_and_protected',
        'sharrow_and_painted'
    ][greatest(bike_lane, 0)] AS bike_lane
FROM features
