WITH legs AS (
    SELECT id0 AS tracking_id, {{km}} AS km, gap_us / 3.6e9 AS hours
    FROM {{consecutive_events}} ANTI JOIN {{gps_jumps}} USING (tracking_id)
    WHERE gap_us BETWEEN 1 AND 300000000
)
SELECT
    route_id,
    hour(event_time)::INT AS hour_of_day,
    count(DISTINCT vehicle_id) AS vehicles,
    sum(km) AS vehicle_km,
    sum(km) / sum(hours) AS running_speed_kmh,
    sum(passenger_count * km) FILTER (passenger_count >= 0) AS passenger_km,
    weighted_avg(if(passenger_count >= 0, passenger_count, NULL), hours) AS mean_load,
    max(passenger_count) FILTER (passenger_count >= 0) AS peak_load
FROM legs JOIN telemetry_history USING (tracking_id)
GROUP BY 1, 2
