SELECT
    tracking_id,
    vehicle_id,
    event_time,
    id0 AS previous_tracking_id,
    {{km}} AS distance_km,
    gap_us / 1e6 AS elapsed_seconds,
    distance_km * 3600 / nullif(elapsed_seconds, 0) AS implied_speed_kmh
FROM {{consecutive_events}}
WHERE distance_km > 0.5 AND (gap_us = 0 OR implied_speed_kmh > 150)
