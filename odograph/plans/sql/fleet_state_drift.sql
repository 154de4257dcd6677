SELECT
    vehicle_id,
    CASE
        WHEN f.event_time IS NULL THEN 'no_state'
        WHEN max(h.event_time) IS NULL THEN 'no_history'
        WHEN f.event_time < max(h.event_time) THEN 'behind'
        ELSE 'ahead'
    END AS finding,
    f.event_time AS state_time,
    max(h.event_time) AS history_time,
    count(*) FILTER (f.event_time IS NULL OR h.event_time > f.event_time) AS newer_events
FROM telemetry_history h FULL JOIN fleet_current_state f USING (vehicle_id)
GROUP BY vehicle_id, f.event_time
HAVING f.event_time IS DISTINCT FROM max(h.event_time)
