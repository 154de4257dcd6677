WITH readings AS (
    SELECT *, fuel_level::VARCHAR::DECIMAL(5, 2) AS level
    FROM {{sound_events}}
    WHERE fuel_level BETWEEN 0 AND 100
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY vehicle_id, event_time)
)
SELECT
    ingest_seq, tracking_id, vehicle_id, event_time,
    lag(event_time) OVER w AS previous_time,
    latitude, longitude,
    (lag(level) OVER w - level)::DECIMAL(5, 2) AS fuel_drop
FROM readings
WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time)
QUALIFY speed = 0 AND lag(speed) OVER w = 0 AND fuel_drop >= 2
    AND event_time <= previous_time + INTERVAL 5 MINUTES
