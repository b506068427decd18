WITH dated AS (
    SELECT
        coalesce(borough, 'unknown') AS borough,
        date_trunc('month', crash_date)::date AS month_start,
        ${severity} AS severity
    FROM ${matched_crashes}
    WHERE crash_date IS NOT NULL
),
calendar AS (
    SELECT
        borough,
        unnest((
            SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM dated
        ))::date AS month_start
    FROM (SELECT DISTINCT borough FROM dated)
),
monthly AS (
    SELECT
        borough,
        month_start,
        count(severity) AS crash_count,
        coalesce(sum(severity), 0)::bigint AS total_severity
    FROM calendar
    LEFT JOIN dated USING (borough, month_start)
    GROUP BY ALL
)
SELECT
    *,
    if(count(*) OVER last_year = 12, sum(total_severity) OVER last_year, NULL)::bigint
        AS severity_12_months,
    lag(crash_count, 12) OVER (PARTITION BY borough ORDER BY month_start) AS crashes_year_before
FROM monthly
WINDOW last_year AS (PARTITION BY borough ORDER BY month_start ROWS 11 PRECEDING)
