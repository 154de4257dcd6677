WITH stored AS {{history_insert}}
SELECT
    tracking_id, vehicle_id, event_time,
    r.distance_diff_km AS old_distance_km,
    new_distance AS distance_diff_km,
    new_seconds AS time_diff_seconds,
    new_reset AS is_odometer_reset
FROM {{recomputed}} r
WHERE coalesce(abs(r.distance_diff_km - new_distance) > 0.001, true)
    OR r.time_diff_seconds IS DISTINCT FROM new_seconds
    OR r.is_odometer_reset IS DISTINCT FROM new_reset
