-- The column street in upper case, with single spaces and a short suffix.
(' ' || upper(trim(street, ' ')))
    .regexp_replace(' +', ' ', 'g')
    .regexp_replace(' STREET$', ' ST')
    .regexp_replace(' AVENUE$', ' AVE')
    .regexp_replace(' ROAD$', ' RD')
    .regexp_replace(' BOULEVARD$', ' BLVD')
    .substr(2)
    .nullif('')
