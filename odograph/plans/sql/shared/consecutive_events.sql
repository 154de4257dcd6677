-- Stored events, with the values of the vehicle's event before them in columns ending in 0.
SELECT
    *,
    lag(tracking_id) OVER w AS id0,
    lag(event_time) OVER w AS time0,
    lag(latitude) OVER w AS lat0,
    lag(longitude) OVER w AS lon0,
    lag(speed) OVER w AS speed0,
    lag(fuel_level) OVER w AS fuel0,
    lag(odometer_km) OVER w AS odometer0,
    lag({{is_late}}) OVER w AS late0,
    epoch_us(event_time) - epoch_us(lag(event_time) OVER w) AS gap_us
FROM telemetry_history
WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, tracking_id)
