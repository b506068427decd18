-- Each matched crash once per factor that it cites.
SELECT *, ${severity} AS severity
FROM ${matched_crashes}
JOIN ${fct_crash_factors} USING (collision_id)
