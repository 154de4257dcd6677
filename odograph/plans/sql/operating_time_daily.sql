WITH pieces AS (
    SELECT
        vehicle_id,
        day AS operational_date,
        speed0,
        epoch_us(least(event_time, day + INTERVAL 1 DAY)) - epoch_us(greatest(time0, day)) AS us
    FROM (
        SELECT *, unnest(list_distinct([time0::DATE, event_time::DATE])) AS day
        FROM {{consecutive_events}}
        WHERE gap_us <= 300000000
    )
)
SELECT
    vehicle_id,
    operational_date,
    sum(if(speed0 > 0, us, 0)) / 1e6 AS moving_seconds,
    sum(if(speed0 > 0, 0, us)) / 1e6 AS stopped_seconds,
    (sum(speed0 * us) FILTER (speed0 > 0))::DOUBLE / sum(us) FILTER (speed0 > 0)
        AS avg_moving_speed_kmh
FROM pieces
WHERE us > 0
GROUP BY ALL
