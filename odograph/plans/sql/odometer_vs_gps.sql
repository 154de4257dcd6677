SELECT
    *,
    gps_distance_km / nullif(odometer_distance_km, 0) AS gps_ratio,
    (sum(odometer_distance_km) OVER so_far)::DECIMAL(22, 2) AS running_odometer_km
FROM (
    SELECT
        vehicle_id,
        event_time::DATE AS operational_date,
        count(*) FILTER (odometer_km < odometer0) AS resets,
        sum(greatest(odometer_km - odometer0, 0))::DECIMAL(22, 2) AS odometer_distance_km,
        sum(if(odometer_km >= odometer0, {{km}}, 0)) AS gps_distance_km
    FROM {{consecutive_events}}
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY vehicle_id ORDER BY operational_date)
