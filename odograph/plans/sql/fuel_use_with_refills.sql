SELECT
    vehicle_id,
    event_time::DATE AS operational_date,
    count(*) AS readings,
    count(*) FILTER (rise >= 5) AS refills,
    sum(if(rise >= 5, rise, 0))::DECIMAL(16, 2) AS refilled_pct,
    (arg_min(fuel_level, place) - arg_max(fuel_level, place) + refilled_pct)::DECIMAL(16, 2)
        AS consumed_pct
FROM (
    SELECT *, fuel_level - lag(fuel_level) OVER w AS rise, row_number() OVER w AS place
    FROM telemetry_history
    WHERE fuel_level IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id, event_time::DATE ORDER BY event_time, tracking_id)
)
GROUP BY 1, 2
