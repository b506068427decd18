-- The column crash_time as minutes since midnight.
CASE
    WHEN regexp_full_match(crash_time, '(\d|[01]\d|2[0-3]):[0-5]\d')
    THEN split_part(crash_time, ':', 1)::int * 60 + split_part(crash_time, ':', 2)::int
END
