SELECT
    request_id, r.vehicle_id, from_time, tracking_id, event_time, latitude, longitude, driver_id,
    date_sub('second', event_time, from_time) AS age_seconds,
    received_at <= from_time AS was_received
FROM route_requests r
LEFT JOIN telemetry_history h ON h.vehicle_id = r.vehicle_id AND event_time <= from_time
QUALIFY 1 = row_number() OVER (PARTITION BY request_id ORDER BY event_time DESC, tracking_id DESC)
