WITH contributions AS ${rpt_factor_contributions},
corridors AS (
    SELECT * EXCLUDE (roadway_type, speed_limit, bike_lane) FROM ${rpt_dangerous_corridors}
),
found AS (
    SELECT 'rpt_factor_contributions', 'not_null', name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM contributions) ON COLUMNS(*))
    UNION ALL
    SELECT
        'rpt_factor_contributions', 'accepted_values', 'attribute_name',
        count(DISTINCT attribute_name)
    FROM contributions
    WHERE attribute_name NOT IN ('bike_lane', 'speed_limit', 'road_class')
    UNION ALL
    SELECT 'rpt_dangerous_corridors', 'not_null', name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM corridors) ON COLUMNS(*))
    UNION ALL
    SELECT 'rpt_dangerous_corridors', 'relationships', 'segment_id', count(segment_id)
    FROM corridors ANTI JOIN ${dim_street_segments} USING (segment_id)
)
FROM ${check_outcomes}
