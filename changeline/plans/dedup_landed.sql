-- One landing row per event id, from its earliest processing day.
SELECT UNNEST(arg_min(l, ts))
FROM landed_changes l WHERE meta_id IS NOT NULL GROUP BY meta_id
