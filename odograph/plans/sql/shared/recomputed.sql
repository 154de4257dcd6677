-- The relation `stored`, with segments measured over each vehicle's whole series.
SELECT
    * EXCLUDE (lat0, lon0),
    coalesce({{km}}, 0)::VARCHAR::DECIMAL(10, 4) AS new_distance
FROM (
    SELECT
        *,
        lag(latitude) OVER w AS lat0,
        lag(longitude) OVER w AS lon0,
        try_cast(coalesce(date_sub('second', lag(event_time) OVER w, event_time), 0) AS INT)
            AS new_seconds,
        coalesce(odometer_km < lag(odometer_km) OVER w, false) AS new_reset
    FROM stored
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, tracking_id)
)
