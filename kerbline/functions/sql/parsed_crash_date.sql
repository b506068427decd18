-- The raw column crash_date as a date.
CASE
    WHEN regexp_full_match(crash_date, '\d{1,2}/\d{1,2}/\d{4}') AND crash_date NOT LIKE '%/0000'
    THEN try_strptime(crash_date, '%m/%d/%Y')::date
END
