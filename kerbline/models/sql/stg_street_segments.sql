WITH features AS (
    SELECT * EXCLUDE (fid)
    FROM street_segments
    WHERE fid IN (
        SELECT min(fid) FROM street_segments WHERE physicalid IS NOT NULL GROUP BY physicalid
    )
)
FROM ${decoded_features}
