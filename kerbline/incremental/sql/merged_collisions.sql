-- The raw crash export as it stands after all updates.
FROM collisions ANTI JOIN collision_updates USING (collision_id)
UNION ALL BY NAME
FROM ${newest_updates} WHERE NOT is_deleted
