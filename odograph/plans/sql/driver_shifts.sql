WITH marked AS (
    SELECT
        *,
        driver_id = lag(driver_id) OVER w
            AND event_time <= lag(event_time) OVER w + INTERVAL 30 MINUTES AS continues
    FROM telemetry_history
    WHERE driver_id IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, tracking_id)
)
SELECT
    arg_min(tracking_id, place) AS first_tracking_id,
    vehicle_id,
    driver_id,
    min(event_time) AS shift_start,
    max(event_time) AS shift_end,
    count(*) AS events,
    count(*) FILTER (speed > 80) AS overspeed_events,
    max(speed) AS max_speed
FROM {{runs}}
GROUP BY vehicle_id, driver_id, run
