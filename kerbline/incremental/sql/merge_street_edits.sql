WITH events AS (
    SELECT *, false AS is_retired FROM ${stg_street_segments}
    UNION ALL BY NAME
    FROM (
        WITH features AS (
            SELECT DISTINCT ON (physicalid, effective_date) *
            FROM street_segment_edits
            ORDER BY edit_id DESC
        )
        FROM ${decoded_features}
    )
),
versions AS (
    SELECT
        *,
        (
            SELECT min(later.effective_date)
            FROM events AS later
            WHERE later.segment_id = own.segment_id
                AND (own.effective_date IS NULL OR later.effective_date > own.effective_date)
        ) AS valid_to
    FROM events AS own
    WHERE NOT is_retired
)
SELECT
    segment_id,
    (row_number() OVER (PARTITION BY segment_id ORDER BY effective_date NULLS FIRST))::int
        AS version_number,
    effective_date AS valid_from,
    valid_to,
    valid_to IS NULL AS is_current,
    * EXCLUDE (segment_id, edit_id, effective_date, is_retired, valid_to)
FROM versions
