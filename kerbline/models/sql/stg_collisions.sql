FROM ${typed_collisions} WHERE lat IS NOT NULL AND lon IS NOT NULL
