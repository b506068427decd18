-- The first and the last vertex of each driveable line of one piece.
SELECT * EXCLUDE (pieces, point), point[1] + 0 AS lon, point[2] + 0 AS lat
FROM (
    SELECT *, unnest([pieces[1][1], pieces[1][-1]]) AS point
    FROM (SELECT *, ${line_pieces} AS pieces FROM ${dim_street_segments})
    WHERE len(pieces) = 1
)
