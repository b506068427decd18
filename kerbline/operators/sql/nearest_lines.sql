-- Each point's nearest line; distances that differ only by rounding go to the lowest line.
SELECT *
FROM ${point_line_distances}
QUALIFY line_id = first(line_id) OVER (PARTITION BY point_id ORDER BY round(distance, 15), line_id)
