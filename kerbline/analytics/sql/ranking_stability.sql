WITH yearly AS (
    SELECT
        segment_id,
        year(crash_date)::int AS crash_year,
        sum(${severity}) AS score,
        rank() OVER (PARTITION BY crash_year ORDER BY score DESC) <= 100 AS is_listed
    FROM ${matched_crashes}
    WHERE ${severity} > 0 AND crash_date IS NOT NULL
    GROUP BY segment_id, crash_year
)
SELECT
    this.crash_year,
    count(*) AS listed_count,
    count(*) FILTER (later.is_listed) AS listed_again_count,
    sum(this.score)::bigint AS total_severity,
    coalesce(sum(later.score), 0)::bigint AS next_year_severity,
    next_year_severity / total_severity AS retained_share
FROM yearly AS this
LEFT JOIN yearly AS later
    ON later.segment_id = this.segment_id AND later.crash_year = this.crash_year + 1
WHERE this.is_listed AND this.crash_year + 1 IN (SELECT crash_year FROM yearly)
GROUP BY this.crash_year
