SELECT
    vehicle_id, tracking_id, event_time, latitude, longitude,
    if(speed > 0, 'en ruta', 'detenido') AS operational_state,
    driver_id, fuel_level, odometer_km,
    coalesce(fuel_level < 15, false) AS has_low_fuel_alarm,
    coalesce(speed > 80, false) AS has_overspeed_alarm
FROM {{latest_events}}
