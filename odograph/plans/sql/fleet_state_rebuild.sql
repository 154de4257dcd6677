SELECT
    vehicle_id, h.tracking_id, h.event_time, h.latitude, h.longitude,
    if(speed > 0, 'en ruta', 'detenido') AS operational_state,
    h.driver_id, h.fuel_level, h.odometer_km,
    coalesce(h.fuel_level < 15, false) AS has_low_fuel_alarm,
    speed > 80 AS has_overspeed_alarm,
    if(finding = 'behind', f.has_no_signal_alarm, false) AS has_no_signal_alarm,
    {{load_time}} AS updated_at,
    if(finding = 'behind', 'updated', 'inserted') AS merge_action
FROM telemetry_history h
JOIN {{fleet_state_drift}} USING (vehicle_id)
LEFT JOIN fleet_current_state f USING (vehicle_id)
WHERE finding IN ('behind', 'no_state')
QUALIFY 1 = row_number() OVER (
    PARTITION BY vehicle_id ORDER BY h.event_time DESC, h.tracking_id DESC
)
