SELECT
    vehicle_id,
    date,
    count(*) AS unique_drivers,
    list(driver_id ORDER BY driver_id NULLS FIRST) AS drivers_list
FROM (SELECT DISTINCT vehicle_id, event_time::DATE AS date, driver_id FROM telemetry_raw)
GROUP BY ALL
HAVING count(*) > 1
ORDER BY date NULLS FIRST, vehicle_id NULLS FIRST
