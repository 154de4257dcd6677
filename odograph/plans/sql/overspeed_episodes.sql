WITH marked AS (
    SELECT *, speed0 > 80 AND gap_us <= 300000000 AS continues
    FROM {{consecutive_events}}
    WHERE speed > 80
)
SELECT
    arg_min(tracking_id, place) AS first_tracking_id,
    vehicle_id,
    arg_min(company_id, place) AS company_id,
    arg_min_null(driver_id, place) AS driver_id,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS events,
    max(speed) AS max_speed
FROM {{runs}}
GROUP BY vehicle_id, run
