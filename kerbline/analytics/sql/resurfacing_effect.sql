WITH daily AS (
    SELECT DISTINCT ON (segment_id, rated_on)
        segment_id, inspection_time::date AS rated_on, system_rating
    FROM ${pavement_links}
    WHERE rating_tier IS NOT NULL AND inspection_time IS NOT NULL
        AND segment_id IN (SELECT min(segment_id) FROM ${dim_street_segments} GROUP BY geom)
    ORDER BY inspection_time DESC, system_rating
),
renewals AS (
    SELECT
        segment_id,
        lag(rated_on) OVER in_time AS last_seen_worn,
        rated_on AS first_seen_renewed,
        lag(system_rating) OVER in_time AS rating_before,
        system_rating AS rating_after
    FROM daily
    WINDOW in_time AS (PARTITION BY segment_id ORDER BY rated_on)
    QUALIFY rating_after - rating_before >= 3
),
crashes AS ${fct_crashes_enriched},
recorded AS (
    SELECT unnest(generate_series(min(crash_date), max(crash_date), INTERVAL 1 DAY))::date AS day
    FROM crashes
),
counted AS (
    SELECT
        renewals.*,
        count(*) FILTER (last_seen_worn - crash_date BETWEEN 1 AND 365) AS crashes_before,
        count(*) FILTER (crash_date - first_seen_renewed BETWEEN 1 AND 365) AS crashes_after
    FROM renewals
    LEFT JOIN crashes USING (segment_id)
    GROUP BY ALL
)
SELECT
    *,
    (SELECT count(*) FROM recorded WHERE last_seen_worn - day BETWEEN 1 AND 365)::int
        AS days_before,
    (SELECT count(*) FROM recorded WHERE day - first_seen_renewed BETWEEN 1 AND 365)::int
        AS days_after
FROM counted
