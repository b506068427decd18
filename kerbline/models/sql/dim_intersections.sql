SELECT
    md5(array_to_string(
        [
            if(contains(degrees::text, 'e'), rtrim(printf('%.18f', degrees), '0'), degrees::text)
            FOR degrees IN [lon, lat]
        ],
        '|'
    )) AS intersection_id,
    lon,
    lat,
    min(borough) AS borough,
    list(full_street_name ORDER BY full_street_name NULLS LAST) AS street_names
FROM (SELECT lon, lat, full_street_name, min(borough) AS borough FROM ${segment_ends} GROUP BY ALL)
GROUP BY lon, lat
HAVING count(full_street_name) >= 2
