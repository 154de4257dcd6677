SELECT
    * EXCLUDE (lat0, lon0, time0, odometer0),
    coalesce({{km}}, 0) AS distance_diff_km,
    coalesce(date_sub('second', time0, event_time), 0) AS time_diff_seconds,
    coalesce(odometer_km < odometer0, false) AS is_odometer_reset
FROM (
    SELECT
        *,
        lag(latitude) OVER w AS lat0,
        lag(longitude) OVER w AS lon0,
        lag(event_time) OVER w AS time0,
        lag(odometer_km) OVER w AS odometer0
    FROM {{clean_events}}
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, tracking_id NULLS FIRST, ingest_seq)
)
