WITH per_vehicle AS (
    SELECT company_id, vehicle_id, sum(distance_diff_km) AS km FROM telemetry_history GROUP BY ALL
)
SELECT
    company_id,
    round(sum(km), 2)::DECIMAL(19, 2) AS total_distance_km,
    count(*) AS active_vehicles_in_period
FROM per_vehicle
GROUP BY ALL
ORDER BY total_distance_km DESC NULLS FIRST, company_id
