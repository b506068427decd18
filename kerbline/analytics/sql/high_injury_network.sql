SELECT
    segment_id,
    row_number() OVER worst_first AS priority,
    total_severity AS total_severity_score,
    length_miles,
    sum(total_severity) OVER worst_first / sum(total_severity) OVER () AS cumulative_share,
    sum(length_miles) OVER worst_first AS cumulative_miles
FROM ${segment_harm}
WHERE total_severity > 0 AND length_miles > 0
WINDOW worst_first AS (ORDER BY total_severity / length_miles DESC, segment_id)
QUALIFY 2 * (sum(total_severity) OVER worst_first - total_severity) < sum(total_severity) OVER ()
