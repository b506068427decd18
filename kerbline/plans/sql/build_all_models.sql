FROM (
    VALUES
    ('stg_collisions', 'staging', (SELECT count(*) FROM ${stg_collisions})),
    ('stg_street_segments', 'staging', (SELECT count(*) FROM ${stg_street_segments})),
    ('stg_pavement', 'staging', (SELECT count(*) FROM ${stg_pavement})),
    ('int_collisions_geocoded', 'intermediate', (SELECT count(*) FROM ${int_collisions_geocoded})),
    (
        'int_crash_factors_unpivoted',
        'intermediate',
        (SELECT count(*) FROM ${int_crash_factors_unpivoted})
    ),
    ('dim_street_segments', 'marts', (SELECT count(*) FROM ${dim_street_segments})),
    ('dim_intersections', 'marts', (SELECT count(*) FROM ${dim_intersections})),
    ('fct_crashes_enriched', 'marts', (SELECT count(*) FROM ${fct_crashes_enriched})),
    ('fct_crash_factors', 'marts', (SELECT count(*) FROM ${fct_crash_factors})),
    ('rpt_dangerous_corridors', 'reports', (SELECT count(*) FROM ${rpt_dangerous_corridors})),
    ('rpt_factor_contributions', 'reports', (SELECT count(*) FROM ${rpt_factor_contributions}))
) AS built(model, layer, row_count)
