-- Each inspection with every segment whose vertices all lie near its line.
WITH inspections AS ${stg_pavement},
vertices AS (
    SELECT DISTINCT segment_id, unnest(flatten(${line_pieces})) AS point_id
    FROM ${dim_street_segments}
),
points AS (SELECT DISTINCT point_id, point_id[1] AS lon, point_id[2] AS lat FROM vertices),
lines AS (SELECT DISTINCT geom AS line_id, geom, 0.0002::double AS radius FROM inspections),
near AS (
    SELECT segment_id, line_id AS geom, count(*) AS vertex_total
    FROM vertices JOIN ${point_line_distances} USING (point_id)
    GROUP BY ALL
)
SELECT segment_id, inspections.*
FROM near
SEMI JOIN (SELECT segment_id, count(*) AS vertex_total FROM vertices GROUP BY ALL)
    USING (segment_id, vertex_total)
JOIN inspections USING (geom)
