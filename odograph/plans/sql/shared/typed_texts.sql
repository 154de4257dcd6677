-- The relation `texts`, with its event columns read as their types.
SELECT
    * REPLACE (
        nullif(tracking_id, '') AS tracking_id,
        nullif(vehicle_id, '') AS vehicle_id,
        nullif(company_id, '') AS company_id,
        nullif(route_id, '') AS route_id,
        nullif(driver_id, '') AS driver_id,
        nullif(event_type, '') AS event_type,
        try_cast(event_time AS TIMESTAMP) AS event_time,
        try_cast(received_at AS TIMESTAMP) AS received_at,
        try_cast(latitude AS DOUBLE) AS latitude,
        try_cast(longitude AS DOUBLE) AS longitude,
        try_cast(speed AS DOUBLE) AS speed,
        try_cast(fuel_level AS DOUBLE) AS fuel_level,
        try_cast(battery_level AS DOUBLE) AS battery_level,
        try_cast(odometer_km AS DOUBLE) AS odometer_km,
        try_cast(try_cast(passenger_count AS DOUBLE) AS INT) AS passenger_count
    ),
    NOT list_contains(
        [
            t = '' OR try_cast(t AS TIMESTAMP) IS NOT NULL
            AND regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            FOR t IN [texts.event_time, texts.received_at]
        ] || [
            n = '' OR regexp_full_match(n, {{number_pattern}}) AND isfinite(try_cast(n AS DOUBLE))
            FOR n IN [
                texts.latitude, texts.longitude, texts.speed, texts.fuel_level,
                texts.battery_level, texts.odometer_km, texts.passenger_count
            ]
        ] || [
            n = floor(n) AND n BETWEEN -2147483648 AND 2147483647
            FOR n IN [try_cast(texts.passenger_count AS DOUBLE)]
        ],
        false
    ) AS is_readable
FROM texts
