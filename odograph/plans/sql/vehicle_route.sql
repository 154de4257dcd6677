SELECT
    vehicle_id, event_time, latitude, longitude, speed,
    distance_diff_km AS distance_from_prev_point
FROM telemetry_history
WHERE event_time BETWEEN TIMESTAMP '2024-03-04' AND TIMESTAMP '2024-03-05 23:59:59'
    AND vehicle_id = 'VEH_0003'
ORDER BY event_time, tracking_id
