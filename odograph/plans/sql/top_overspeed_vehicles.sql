SELECT
    vehicle_id,
    company_id,
    count(*) FILTER (speed > 80) AS total_overspeed_events,
    max(speed) AS max_speed_recorded
FROM telemetry_history
GROUP BY ALL
HAVING total_overspeed_events > 0
ORDER BY total_overspeed_events DESC, vehicle_id, company_id
LIMIT 10
