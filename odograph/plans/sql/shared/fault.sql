-- The reason of the earliest rule that a row fails by itself, or null.
CASE
    WHEN vehicle_id IS NULL OR event_time IS NULL OR latitude IS NULL OR longitude IS NULL
        THEN 'Missing required fields'
    WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
        THEN 'Invalid GPS coordinates'
    WHEN speed > 150 THEN 'Impossible speed (>150 km/h)'
    WHEN event_time > received_at THEN 'Event time > received_at'
END
