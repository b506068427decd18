SELECT DISTINCT * FROM ${int_crash_factors_unpivoted}
