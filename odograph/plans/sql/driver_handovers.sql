SELECT
    vehicle_id,
    event_time::DATE AS operation_date,
    count(*) FILTER (is_handover) AS handovers,
    count(DISTINCT driver_id) AS unique_drivers_count,
    min(event_time) FILTER (is_handover) AS first_handover_at,
    max(event_time) FILTER (is_handover) AS last_handover_at
FROM (
    SELECT *, driver_id != lag(driver_id) OVER w AS is_handover
    FROM telemetry_history
    WHERE driver_id IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id, event_time::DATE ORDER BY event_time, tracking_id)
)
GROUP BY ALL
HAVING handovers >= 2
