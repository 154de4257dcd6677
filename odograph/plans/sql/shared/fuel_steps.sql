SELECT *, fuel0 - fuel_level AS fuel_drop
FROM {{consecutive_events}}
WHERE gap_us <= 300000000 AND fuel0 IS NOT NULL AND fuel_level IS NOT NULL
