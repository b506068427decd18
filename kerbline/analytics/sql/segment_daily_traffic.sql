WITH readings AS (
    SELECT physicalid, direction, counted_at, max(volume) AS volume
    FROM traffic_counts
    WHERE COLUMNS(*) IS NOT NULL AND volume >= 0
    GROUP BY ALL
),
hourly AS (
    SELECT physicalid, direction, hour(counted_at), avg(volume) AS volume, count(*) AS readings
    FROM readings
    GROUP BY ALL
)
SELECT
    physicalid AS segment_id,
    sum(volume) AS daily_volume,
    count(DISTINCT direction) AS direction_count,
    sum(readings)::bigint AS reading_count
FROM (FROM hourly QUALIFY count(*) OVER (PARTITION BY physicalid, direction) = 24)
GROUP BY ALL
