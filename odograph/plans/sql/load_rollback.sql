WITH removed AS (FROM telemetry_history WHERE processed_at::DATE = '2024-03-04'),
events AS (FROM telemetry_history ANTI JOIN removed USING (tracking_id)),
losses AS (
    SELECT vehicle_id, event_time::DATE AS operational_date, count(*) AS removed_events
    FROM removed
    GROUP BY ALL
),
days AS (
    FROM {{days_of_history}}
    SEMI JOIN daily_operational_metrics USING (vehicle_id, operational_date)
),
latest AS (
    SELECT vehicle_id, last(tracking_id ORDER BY event_time, tracking_id) AS latest_id
    FROM events
    GROUP BY ALL
),
states AS (
    SELECT
        vehicle_id,
        if(tracking_id IN (SELECT tracking_id FROM removed), latest_id, tracking_id) AS state_id
    FROM fleet_current_state LEFT JOIN latest USING (vehicle_id)
)
SELECT
    vehicle_id,
    operational_date,
    removed_events,
    km::DECIMAL(12, 2) AS total_distance_km,
    mean_speed::DECIMAL(5, 2) AS avg_speed_kmh,
    top_speed AS max_speed_kmh,
    fuel_use::DECIMAL(5, 2) AS estimated_fuel_consumption_pct,
    speeding::INT AS overspeed_events_count,
    state_id AS state_tracking_id
FROM losses
LEFT JOIN days USING (vehicle_id, operational_date)
LEFT JOIN states USING (vehicle_id)
