WITH originals AS (
    SELECT *
    FROM {{sound_events}}
    QUALIFY ingest_seq = min(ingest_seq) OVER (
        PARTITION BY tracking_id, vehicle_id, event_time, event_type
    )
)
SELECT
    vehicle_id,
    event_time::DATE AS operational_date,
    count(*) AS events,
    coalesce(sum({{km}}), 0) AS total_distance_km,
    avg(speed) AS avg_speed_kmh,
    max(speed) AS max_speed_kmh,
    arg_min_null(fuel_level, place) - arg_max_null(fuel_level, place)
        AS estimated_fuel_consumption_pct,
    count(*) FILTER (speed > 80) AS overspeed_events_count
FROM (
    SELECT
        *, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0, row_number() OVER w AS place
    FROM originals
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, ingest_seq)
)
GROUP BY ALL
