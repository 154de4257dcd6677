-- The fleet rows that the feed, as one batch, would put into an empty table.
WITH unrounded AS (
    SELECT
        *,
        if(speed > 0, 'en ruta', 'detenido') AS operational_state,
        coalesce(fuel_level < 15, false) AS has_low_fuel_alarm,
        speed > 80 AS has_overspeed_alarm
    FROM {{storable_events}}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY vehicle_id ORDER BY event_time DESC, tracking_id DESC, ingest_seq DESC
    )
)
SELECT
    vehicle_id, tracking_id, event_time, latitude, longitude, operational_state, driver_id,
    fuel_level, odometer_km, has_low_fuel_alarm, has_overspeed_alarm,
    false AS has_no_signal_alarm, {{load_time}} AS updated_at
FROM {{in_stored_types}}
