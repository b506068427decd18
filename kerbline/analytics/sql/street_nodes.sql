SELECT
    lon,
    lat,
    count(*) AS end_count,
    count(DISTINCT segment_id) AS segment_count,
    count(DISTINCT full_street_name) AS name_count,
    CASE
        WHEN name_count >= 2 THEN 'intersection'
        WHEN end_count = 1 THEN 'dead_end'
        ELSE 'continuation'
    END AS node_kind
FROM ${segment_ends}
GROUP BY lon, lat
