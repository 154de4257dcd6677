WITH marked AS (
    SELECT *, late0 AND gap_us <= 1800000000 AS continues
    FROM {{consecutive_events}}
    WHERE {{is_late}}
)
SELECT
    arg_min(tracking_id, place) AS first_tracking_id,
    vehicle_id,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    arg_min(latitude, place) AS start_latitude,
    arg_min(longitude, place) AS start_longitude,
    arg_max(latitude, place) AS end_latitude,
    arg_max(longitude, place) AS end_longitude,
    count(*) AS events,
    min(received_at) AS first_received_at,
    max({{delay_us}}) // 1000000 AS max_delay_seconds
FROM {{runs}}
GROUP BY vehicle_id, run
