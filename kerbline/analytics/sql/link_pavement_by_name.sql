SELECT
    segment_id,
    street_key,
    count(*) AS link_count,
    avg(system_rating) FILTER (rating_tier IS NOT NULL) AS mean_rating,
    max(inspection_time) AS last_inspection
FROM ${segment_streets}
JOIN (
    SELECT *, ${borough_key} AS borough_key, ${street_key} AS street_key
    FROM (SELECT *, on_street_name AS street FROM ${stg_pavement})
) USING (borough_key, street_key)
GROUP BY ALL
