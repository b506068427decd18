WITH ends AS ${segment_ends},
links AS (
    SELECT one.segment_id AS a, other.segment_id AS b
    FROM ends AS one JOIN ends AS other USING (lon, lat)
)
SELECT
    segment_id,
    coalesce(label, segment_id) AS component_id,
    count(*) OVER (PARTITION BY coalesce(label, segment_id)) AS component_size
FROM ${dim_street_segments}
LEFT JOIN ${lowest_linked_node} ON node = segment_id
