-- The rows of found(model, column_name, check_name, failures), with whether each check passed.
SELECT model, column_name, check_name, failures::bigint AS failures, failures = 0 AS passed
FROM found AS each_check(model, check_name, column_name, failures)
