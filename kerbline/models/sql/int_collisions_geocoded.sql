SELECT collision_id, lon, lat, segment_id, roadway_type FROM ${matched_crashes}
