SELECT
    segment_id,
    harmful_count,
    peer_mean,
    if(variance > peer_mean, peer_mean / variance, 1) AS prior_weight,
    prior_weight * peer_mean + (1 - prior_weight) * harmful_count AS smoothed_count
FROM (
    SELECT
        *, avg(harmful_count) OVER peers AS peer_mean, var_pop(harmful_count) OVER peers AS variance
    FROM ${segment_harm}
    WHERE geom IS NOT NULL
    WINDOW peers AS (PARTITION BY roadway_type, speed_limit)
)
ORDER BY smoothed_count DESC, segment_id
