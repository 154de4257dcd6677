SELECT *, count(*) OVER (PARTITION BY tracking_id, vehicle_id, event_time, event_type) AS copies
FROM {{events}}
QUALIFY copies > 1
