SELECT
    tracking_id, vehicle_id, driver_id, event_time, latitude, longitude, fuel_drop,
    (median(fuel_drop::DOUBLE) OVER vehicle)::DECIMAL(7, 3) AS usual_drop,
    CASE WHEN count(DISTINCT fuel_drop) OVER vehicle > 1 THEN
        (fuel_drop - avg(fuel_drop) OVER vehicle) / stddev_samp(fuel_drop) OVER vehicle
    END AS z_score
FROM {{fuel_steps}}
WHERE speed = 0 AND speed0 = 0
WINDOW vehicle AS (PARTITION BY vehicle_id)
QUALIFY fuel_drop >= 2
