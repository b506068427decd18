-- Weighted casualties of a staged crash; 0 if unknown or negative.
greatest(coalesce(5 * persons_killed::bigint + persons_injured, 0), 0)
