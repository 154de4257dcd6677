SELECT
    vehicle_id,
    operational_date,
    CASE
        WHEN company_id IS NULL THEN 'no_metrics'
        WHEN history_events IS NULL THEN 'no_events'
        WHEN abs(history_distance_km - total_distance_km) > 0.05 THEN 'differs'
        WHEN history_max_speed != max_speed_kmh THEN 'differs'
    END AS finding,
    history_events,
    history_distance_km,
    history_max_speed,
    total_distance_km AS stored_distance_km,
    max_speed_kmh AS stored_max_speed
FROM (
    SELECT
        vehicle_id,
        event_time::DATE AS operational_date,
        count(*) AS history_events,
        coalesce(sum(distance_diff_km), 0)::DECIMAL(20, 4) AS history_distance_km,
        max(speed) AS history_max_speed
    FROM telemetry_history
    GROUP BY ALL
)
FULL JOIN daily_operational_metrics USING (vehicle_id, operational_date)
WHERE finding IS NOT NULL
