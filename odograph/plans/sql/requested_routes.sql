SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY event_time, tracking_id) AS point_no,
    tracking_id, vehicle_id, event_time, latitude, longitude, speed,
    distance_diff_km AS distance_from_prev_point
FROM route_requests JOIN telemetry_history USING (vehicle_id)
WHERE event_time BETWEEN from_time AND to_time
