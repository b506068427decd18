-- The distance from each of points(point_id, lon, lat) to each of lines(line_id, geom, radius)
-- that lies within the radius.
WITH edges AS (
    SELECT line_id, radius, unnest(${line_edges}, recursive := true) FROM lines
),
offsets AS (
    SELECT
        *,
        x2 - x1 AS dx,
        y2 - y1 AS dy,
        coalesce(((lon - x1) * dx + (lat - y1) * dy) / nullif(dx * dx + dy * dy, 0), 0) AS t
    FROM points
    JOIN edges
        ON lon BETWEEN least(x1, x2) - 1.01 * radius AND greatest(x1, x2) + 1.01 * radius
        AND lat BETWEEN least(y1, y2) - 1.01 * radius AND greatest(y1, y2) + 1.01 * radius
)
SELECT
    point_id,
    line_id,
    min(sqrt(
        CASE
            WHEN t <= 0 THEN (lon - x1) ** 2 + (lat - y1) ** 2
            WHEN t >= 1 THEN (lon - x2) ** 2 + (lat - y2) ** 2
            ELSE (lon - x1 - t * dx) ** 2 + (lat - y1 - t * dy) ** 2
        END
    )) AS distance
FROM offsets
GROUP BY point_id, line_id, radius
HAVING distance <= radius
