-- Every version of every segment: archived ones, the centerline's, and edited ones.
WITH archived AS (
    WITH features AS (
        SELECT DISTINCT ON (physicalid, replaced_on) * EXCLUDE (archive_id)
        FROM street_segment_archive
        ORDER BY archive_id DESC
    )
    FROM ${decoded_features}
),
unedited AS (
    SELECT
        *,
        (
            SELECT max(earlier.replaced_on)
            FROM archived AS earlier
            WHERE earlier.segment_id = own.segment_id
                AND coalesce(earlier.replaced_on < own.replaced_on, true)
        ) AS valid_from,
        least(
            replaced_on,
            (SELECT min(effective_date) FROM street_segment_edits WHERE physicalid = own.segment_id)
        ) AS valid_to
    FROM (FROM archived UNION ALL BY NAME FROM ${stg_street_segments}) AS own
)
SELECT
    *,
    (row_number() OVER (PARTITION BY segment_id ORDER BY valid_from NULLS FIRST))::int
        AS version_number
FROM (
    FROM unedited WHERE coalesce(valid_from < valid_to, true)
    UNION ALL BY NAME
    SELECT * EXCLUDE (version_number) FROM ${merge_street_edits} WHERE valid_from IS NOT NULL
)
