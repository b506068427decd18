SELECT
    geom,
    len(flatten(${line_pieces}))::int AS vertex_count,
    nullif(oftcode, '') AS oft_code,
    if(systemrating = 0 OR isnan(systemrating), NULL, systemrating) AS system_rating,
    CASE
        WHEN system_rating >= 9 THEN 'excellent'
        WHEN system_rating >= 7 THEN 'good'
        WHEN system_rating >= 5 THEN 'fair'
        WHEN system_rating >= 3 THEN 'poor'
        WHEN system_rating > 0 THEN 'very_poor'
    END AS rating_tier,
    nullif(nonratingreason, '') AS non_rating_reason,
    nullif(boroughname, '') AS borough,
    nullif(onstreetname, '') AS on_street_name,
    nullif(road_type, '') AS road_type,
    if(strftime(moment, '%Y-%m-%d %H:%M:%S') = inspectiontime AND year(moment) > 0, moment, NULL)
        AS inspection_time
FROM (
    SELECT
        * REPLACE (${valid_line} AS geom),
        try_strptime(inspectiontime, '%Y-%m-%d %H:%M:%S') AS moment
    FROM (SELECT * RENAME (the_geom AS geom) FROM pavement_ratings)
)
