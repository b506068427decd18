SELECT
    *,
    miles / nullif(sum(miles) OVER (PARTITION BY borough, inspection_year), 0) AS share_of_miles
FROM (
    SELECT
        coalesce(${borough_key}, 'unknown') AS borough,
        year(inspection_time)::int AS inspection_year,
        coalesce(rating_tier, 'unrated') AS rating_tier,
        count(*) AS inspection_count,
        sum(coalesce(${length_miles}, 0)) AS miles
    FROM (SELECT DISTINCT * FROM ${stg_pavement} WHERE inspection_time IS NOT NULL)
    GROUP BY ALL
)
