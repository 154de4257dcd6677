SELECT
    q.id AS quarantine_id, h.tracking_id, h.vehicle_id, h.event_time,
    error_reason, quarantined_at, processed_at,
    ['quarantine', 'same', 'history'][sign(epoch_us(quarantined_at) - epoch_us(processed_at)) + 2]
        AS came_first
FROM quarantine_events q JOIN telemetry_history h ON lower(q.tracking_id) = h.tracking_id
