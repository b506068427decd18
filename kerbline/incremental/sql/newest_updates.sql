-- The update that counts for each crash of the feed.
SELECT DISTINCT ON (collision_id) * FROM collision_updates ORDER BY update_id DESC
