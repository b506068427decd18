WITH texts(source_table, geom) AS (
    SELECT 'street_segments', geom FROM street_segments
    UNION ALL SELECT 'pavement_ratings', the_geom FROM pavement_ratings
    UNION ALL SELECT 'street_permits', wkt FROM street_permits
),
judged(source_table, is_missing, is_valid) AS (
    SELECT source_table, coalesce(geom, '') = '', ${valid_line} IS NOT NULL FROM texts
    UNION ALL
    SELECT
        'collisions',
        latitude IS NULL OR longitude IS NULL,
        abs(longitude) <= 180 AND abs(latitude) <= 90 AND (longitude <> 0 OR latitude <> 0)
    FROM collisions
)
SELECT
    source_table,
    count(is_missing) AS row_count,
    count(*) FILTER (is_missing) AS missing_count,
    count(*) FILTER (NOT is_missing AND NOT is_valid) AS invalid_count,
    count(*) FILTER (is_valid) AS valid_count,
    valid_count / nullif(row_count, 0) AS coverage,
    coverage < 0.01 AS below_one_percent
FROM unnest(['collisions', 'street_segments', 'pavement_ratings', 'street_permits'])
    AS sources(source_table)
LEFT JOIN judged USING (source_table)
GROUP BY source_table
