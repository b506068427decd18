SELECT
    fid,
    geom IS NOT NULL AS is_valid,
    len(pieces)::int AS piece_count,
    len(flatten(pieces))::int AS vertex_count,
    list_min([v[1] FOR v IN flatten(pieces)]) AS min_lon,
    list_min([v[2] FOR v IN flatten(pieces)]) AS min_lat,
    list_max([v[1] FOR v IN flatten(pieces)]) AS max_lon,
    list_max([v[2] FOR v IN flatten(pieces)]) AS max_lat,
    ${length_miles} AS length_miles
FROM (
    SELECT *, ${line_pieces} AS pieces
    FROM (SELECT fid, ${valid_line} AS geom FROM street_segments)
)
