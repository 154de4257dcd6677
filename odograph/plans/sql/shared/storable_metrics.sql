SELECT * FROM (
    SELECT
        vehicle_id,
        company_id,
        operational_date,
        try_cast(total_distance_km AS DECIMAL(12, 2)) AS total_distance_km,
        try_cast(avg_speed_kmh AS DECIMAL(5, 2)) AS avg_speed_kmh,
        try_cast(max_speed_kmh AS DECIMAL(5, 2)) AS max_speed_kmh,
        try_cast(estimated_fuel_consumption_pct AS DECIMAL(5, 2)) AS estimated_fuel_consumption_pct,
        overspeed_events_count::INT AS overspeed_events_count,
        {{load_time}} AS updated_at
    FROM {{daily_metrics}}
    QUALIFY count(*) OVER (PARTITION BY vehicle_id, operational_date) = 1
)
WHERE COLUMNS(*) IS NOT NULL AND length(vehicle_id) <= 50 AND length(company_id) <= 50
