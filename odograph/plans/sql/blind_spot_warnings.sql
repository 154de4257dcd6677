WITH cells AS (
    SELECT round(latitude, 3) AS lat0, round(longitude, 3) AS lon0
    FROM telemetry_history
    WHERE {{is_late}}
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT ingest_seq, vehicle_id, event_time, count(*) AS cells_near, min({{km}}) AS nearest_km
FROM {{sound_events}} JOIN cells ON {{km}} <= 0.25
WHERE speed > 0
GROUP BY ALL
