SELECT 'staging' AS layer, * FROM ${check_staging_models}
UNION ALL
SELECT 'intermediate', * FROM ${check_intermediate_models}
UNION ALL
SELECT 'marts', * FROM ${check_mart_models}
UNION ALL
SELECT 'reports', * FROM ${check_report_models}
