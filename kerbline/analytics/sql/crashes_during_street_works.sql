WITH works AS (
    SELECT
        *,
        ${borough_key} AS borough_key,
        ${street_key} AS street_key,
        (work_end_date - work_start_date + 1)::int AS work_days
    FROM (SELECT *, boroughname AS borough, onstreetname AS street FROM street_permits)
    WHERE work_days > 0
)
SELECT
    permit_id,
    work_days,
    count(DISTINCT segment_id) AS segment_count,
    count(*) FILTER (crash_date BETWEEN work_start_date AND work_end_date) AS crashes_during,
    count(*) FILTER (work_start_date - crash_date BETWEEN 1 AND work_days) AS crashes_before
FROM works
LEFT JOIN ${segment_streets} USING (borough_key, street_key)
LEFT JOIN ${fct_crashes_enriched} USING (segment_id)
GROUP BY ALL
