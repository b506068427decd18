-- The column borough in the form of a decoded borough.
nullif(regexp_replace(lower(trim(borough, ' ')), ' +', '_', 'g'), '')
