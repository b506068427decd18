WITH listed AS (
    SELECT
        segment_id,
        death_weight,
        sum(greatest(death_weight * persons_killed::bigint + persons_injured, 0))::bigint AS score,
        rank() OVER (PARTITION BY death_weight ORDER BY score DESC) AS score_rank
    FROM (SELECT *, unnest([1, 5, 20, 100]) AS death_weight FROM ${matched_crashes})
    GROUP BY segment_id, death_weight
    QUALIFY score > 0 AND score_rank <= 100
)
FROM listed
LEFT JOIN (SELECT segment_id, score_rank AS standard_rank FROM listed WHERE death_weight = 5)
    USING (segment_id)
