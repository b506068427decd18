FROM (
    SELECT collision_id, unnest([*COLUMNS('factor_\d')]) AS contributing_factor
    FROM ${stg_collisions}
)
WHERE contributing_factor <> 'Unspecified'
