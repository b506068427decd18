SELECT segment_id, roadway_type, * EXCLUDE (segment_id, roadway_type)
FROM ${stg_street_segments}
WHERE ${is_driveable}
