-- The column geom if it is a line on the globe. Its outline is tested with V for each vertex.
CASE
    WHEN regexp_full_match(
        regexp_replace(
            regexp_replace(
                lower(geom),
                '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?\s+[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?', 'V', 'g'
            ),
            '\s*([(),])\s*', '\1', 'g'
        ),
        '\s*(linestring\(V(,V)+\)|multilinestring\(\(V(,V)+\)(,\(V(,V)+\))*\))'
    )
    AND list_bool_and([abs(v[1]) <= 180 AND abs(v[2]) <= 90 FOR v IN flatten(${line_pieces})])
    THEN geom
END
