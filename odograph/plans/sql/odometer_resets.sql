SELECT
    *,
    lag(odometer_km) OVER (
        PARTITION BY vehicle_id
        ORDER BY event_time NULLS FIRST, tracking_id NULLS FIRST, ingest_seq
    ) AS previous_odometer,
    previous_odometer - odometer_km AS odometer_drop
FROM {{events}}
QUALIFY odometer_km < previous_odometer
