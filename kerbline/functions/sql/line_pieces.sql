-- The pieces of the WKT in the column geom, each a list of [lon, lat].
[
    [
        [try_cast(number AS double) FOR number IN regexp_extract_all(vertex, '\S+')]
        FOR vertex IN string_split(body, ',')
    ]
    FOR body IN regexp_extract_all(geom, '\(([^()]+)\)', 1)
]
