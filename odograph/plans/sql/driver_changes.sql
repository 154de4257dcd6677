SELECT vehicle_id, operation_date, len(drivers) AS unique_drivers_count, drivers AS drivers_list
FROM (
    SELECT
        vehicle_id,
        event_time::DATE AS operation_date,
        list_sort(list_distinct(list(driver_id))) AS drivers
    FROM telemetry_history
    GROUP BY ALL
)
WHERE len(drivers) >= 2
ORDER BY operation_date DESC, len(drivers) DESC, vehicle_id
