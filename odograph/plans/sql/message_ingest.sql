WITH objects AS (
    SELECT DISTINCT message_id, broker_time, try_cast(payload AS JSON) AS j FROM tracker_messages
),
readable AS (
    SELECT
        message_id,
        j ->> 'tracking_id' AS tracking_id,
        j ->> 'vehicle_id' AS vehicle_id,
        j ->> 'company_id' AS company_id,
        j ->> 'route_id' AS route_id,
        j ->> 'driver_id' AS driver_id,
        try_cast(j ->> 'event_time' AS TIMESTAMP) AS event_time,
        broker_time AS received_at,
        try_cast(j ->> 'latitude' AS DOUBLE) AS latitude,
        try_cast(j ->> 'longitude' AS DOUBLE) AS longitude,
        try_cast(j ->> 'speed' AS DOUBLE) AS speed,
        try_cast(j ->> 'fuel_level' AS DOUBLE) AS fuel_level,
        try_cast(j ->> 'battery_level' AS DOUBLE) AS battery_level,
        try_cast(j ->> 'odometer_km' AS DOUBLE) AS odometer_km,
        try_cast(j ->> 'passenger_count' AS INT) AS passenger_count,
        j ->> 'event_type' AS event_type
    FROM objects
    WHERE json_type(j) = 'OBJECT'
        AND list_has_all(['NULL', 'VARCHAR'], json_type(j, [
            'tracking_id', 'vehicle_id', 'company_id', 'route_id', 'driver_id', 'event_type'
        ]))
        AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(j, [
            'latitude', 'longitude', 'speed', 'fuel_level', 'battery_level', 'odometer_km'
        ]))
        AND ((j ->> 'passenger_count') IS NULL
            OR json_type(j, 'passenger_count') LIKE '%BIGINT' AND passenger_count IS NOT NULL)
        AND ((j ->> 'event_time') IS NULL OR event_time IS NOT NULL AND regexp_full_match(
            j ->> 'event_time', '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
        ))
)
SELECT *, coalesce({{fault}}, 'accepted') AS status FROM readable
UNION ALL BY NAME
SELECT message_id, 'unreadable' AS status FROM objects ANTI JOIN readable USING (message_id)
