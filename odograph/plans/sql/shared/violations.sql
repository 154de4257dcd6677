-- A list of the row's breaches of history's constraints, each as [column, problem].
list_filter([
    ['tracking_id', CASE
        WHEN tracking_id IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(tracking_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
            THEN 'format' END],
    ['vehicle_id', CASE WHEN length(vehicle_id) > 50 THEN 'length' END],
    ['company_id', CASE
        WHEN company_id IS NULL THEN 'missing' WHEN length(company_id) > 50 THEN 'length' END],
    ['route_id', CASE WHEN length(route_id) > 50 THEN 'length' END],
    ['driver_id', CASE WHEN length(driver_id) > 50 THEN 'length' END],
    ['received_at', CASE WHEN received_at IS NULL THEN 'missing' END],
    ['event_type', CASE
        WHEN event_type IS NULL THEN 'missing' WHEN length(event_type) > 10 THEN 'length' END],
    ['speed', CASE
        WHEN speed IS NULL THEN 'missing'
        WHEN try_cast(speed::VARCHAR AS DECIMAL(5, 2)) IS NULL THEN 'range' END],
    ['odometer_km', CASE
        WHEN odometer_km IS NULL THEN 'missing'
        WHEN try_cast(odometer_km::VARCHAR AS DECIMAL(12, 2)) IS NULL THEN 'range' END],
    ['fuel_level', CASE
        WHEN try_cast(coalesce(fuel_level, 0)::VARCHAR AS DECIMAL(5, 2)) IS NULL
            THEN 'range' END],
    ['battery_level', CASE
        WHEN try_cast(coalesce(battery_level, 0)::VARCHAR AS DECIMAL(5, 2)) IS NULL
            THEN 'range' END]
], lambda breach: breach[2] IS NOT NULL)
