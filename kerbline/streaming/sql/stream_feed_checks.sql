WITH updates AS (
    SELECT DISTINCT *, published_at::date AS published_day, ${parsed_crash_date} AS crash_day
    FROM collision_updates
)
SELECT
    published_day,
    count(*) AS update_count,
    count(*) FILTER (is_deleted) AS delete_count,
    count(*) FILTER (
        NOT is_deleted
        AND (latitude IS NULL OR longitude IS NULL OR (latitude = 0 AND longitude = 0))
    ) AS no_position_count,
    count(*) FILTER (NOT is_deleted AND crash_day IS NULL) AS bad_date_count,
    count(*) FILTER (NOT is_deleted AND crash_day > published_day) AS future_date_count,
    count(*) FILTER (NOT is_deleted AND crash_day < published_day - 7) AS late_count,
    count(*) FILTER (
        NOT is_deleted
        AND (number_of_persons_injured >= 0 AND number_of_persons_killed >= 0) IS NOT TRUE
    ) AS bad_casualty_count
FROM updates
GROUP BY published_day
