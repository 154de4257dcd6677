WITH events AS (FROM telemetry_history)
SELECT
    vehicle_id,
    operational_date,
    coalesce(stored.company_id, first_company) AS company_id,
    km::DECIMAL(12, 2) AS total_distance_km,
    mean_speed::DECIMAL(5, 2) AS avg_speed_kmh,
    top_speed AS max_speed_kmh,
    fuel_use::DECIMAL(5, 2) AS estimated_fuel_consumption_pct,
    speeding::INT AS overspeed_events_count,
    {{load_time}} AS updated_at
FROM {{days_of_history}}
LEFT JOIN daily_operational_metrics stored USING (vehicle_id, operational_date)
WHERE stored.company_id IS NULL
    OR abs(stored.total_distance_km - km) > 0.05
    OR abs(stored.avg_speed_kmh - mean_speed) > 0.01
    OR stored.max_speed_kmh != top_speed
    OR abs(stored.estimated_fuel_consumption_pct - fuel_use) > 0.01
    OR stored.overspeed_events_count != speeding
