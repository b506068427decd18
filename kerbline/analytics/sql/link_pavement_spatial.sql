WITH linked AS ${pavement_links}
FROM (SELECT segment_id, count(*) AS link_count FROM linked GROUP BY ALL)
LEFT JOIN (
    SELECT DISTINCT ON (segment_id) segment_id, system_rating, rating_tier, inspection_time
    FROM linked
    WHERE rating_tier IS NOT NULL AND inspection_time IS NOT NULL
    ORDER BY inspection_time DESC, system_rating
) USING (segment_id)
