SELECT
    *,
    (mention_count - crash_count) / crash_count AS inflation,
    sum(mention_count - crash_count) OVER () / sum(crash_count) OVER () AS overall_inflation
FROM (
    SELECT
        contributing_factor, count(*) AS mention_count, count(DISTINCT collision_id) AS crash_count
    FROM ${int_crash_factors_unpivoted}
    GROUP BY ALL
)
