WITH states AS (
    SELECT *
    FROM {{sound_events}}
    QUALIFY coalesce(event_time > max(event_time) OVER (
        PARTITION BY vehicle_id ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT ingest_seq, vehicle_id, event_time, alarm, if(is_on, 'raised', 'cleared') AS transition
FROM (
    SELECT *, 'low_fuel' AS alarm, coalesce(fuel_level < 15, false) AS is_on FROM states
    UNION ALL
    SELECT *, 'overspeed', coalesce(speed > 80, false) FROM states
)
QUALIFY is_on != lag(is_on, 1, false) OVER (PARTITION BY vehicle_id, alarm ORDER BY ingest_seq)
