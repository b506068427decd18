WITH states AS (FROM ${segment_states} WHERE ${is_driveable}),
changes AS (
    SELECT after.segment_id, after.valid_from AS change_date, change_kind, before.roadway_type
    FROM states AS before
    JOIN states AS after
        ON after.segment_id = before.segment_id AND after.valid_from = before.valid_to,
        unnest(['bike_lane_added', 'speed_lowered', 'lanes_reduced']) AS kinds(change_kind)
    WHERE CASE change_kind
        WHEN 'bike_lane_added' THEN before.bike_lane IS NULL AND after.bike_lane IS NOT NULL
        WHEN 'speed_lowered' THEN after.speed_limit < before.speed_limit
        ELSE after.number_of_travel_lanes < before.number_of_travel_lanes
    END
),
dated AS MATERIALIZED (
    SELECT
        segment_id AS crash_segment,
        roadway_type AS crash_class,
        crash_date,
        segment_id NOT IN (SELECT segment_id FROM changes) AS is_control
    FROM ${road_design_at_crash_time}
),
counted AS (
    SELECT
        segment_id,
        change_date,
        change_kind,
        count(*) FILTER (crash_segment = segment_id AND crash_date < change_date) AS crashes_before,
        count(*) FILTER (crash_segment = segment_id AND crash_date >= change_date) AS crashes_after,
        count(*) FILTER (is_control AND crash_class = roadway_type AND crash_date < change_date)
            AS control_before,
        count(*) FILTER (is_control AND crash_class = roadway_type AND crash_date >= change_date)
            AS control_after,
        crashes_before * control_after / nullif(control_before, 0) AS expected_after
    FROM changes
    LEFT JOIN dated ON crash_date BETWEEN change_date - 365 AND change_date + 364
    GROUP BY segment_id, change_date, change_kind
)
SELECT
    *,
    sum(crashes_after) FILTER (expected_after IS NOT NULL) OVER kind
        / nullif(sum(expected_after) OVER kind, 0) AS kind_effect
FROM counted
WINDOW kind AS (PARTITION BY change_kind)
