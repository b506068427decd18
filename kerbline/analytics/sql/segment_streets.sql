-- Each driveable segment with the keys of its borough and street.
SELECT segment_id, borough AS borough_key, ${street_key} AS street_key
FROM (SELECT *, full_street_name AS street FROM ${dim_street_segments})
