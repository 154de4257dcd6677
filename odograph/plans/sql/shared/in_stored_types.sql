-- The relation `unrounded`, with doubles rounded from their shortest decimal text.
SELECT * REPLACE (
    lower(tracking_id) AS tracking_id,
    latitude::VARCHAR::DECIMAL(9, 6) AS latitude,
    longitude::VARCHAR::DECIMAL(9, 6) AS longitude,
    speed::VARCHAR::DECIMAL(5, 2) AS speed,
    fuel_level::VARCHAR::DECIMAL(5, 2) AS fuel_level,
    battery_level::VARCHAR::DECIMAL(5, 2) AS battery_level,
    odometer_km::VARCHAR::DECIMAL(12, 2) AS odometer_km
)
FROM unrounded
