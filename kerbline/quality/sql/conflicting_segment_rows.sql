SELECT
    physicalid AS segment_id,
    count(*) AS row_count,
    min(fid) AS kept_fid,
    count(DISTINCT (
        geom, rw_type, number_tra, posted_spe, trafdir, full_stree, boroughcod, bike_lane
    )) AS version_count,
    count(DISTINCT [geom]) > 1 AS geometry_differs,
    count(DISTINCT coalesce(rw_type IN (1, 2, 8, 9, 10), false)) > 1 AS driveable_differs
FROM street_segments
GROUP BY physicalid
HAVING count(physicalid) > 1
