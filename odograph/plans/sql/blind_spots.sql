SELECT
    round(latitude, 3)::DECIMAL(7, 3) AS zone_lat,
    round(longitude, 3)::DECIMAL(7, 3) AS zone_lon,
    count(*) AS total_delayed_events,
    (((sum({{delay_us}}) // count(*) + 300000) // 600000)::BIGINT * 0.01)::DECIMAL(14, 2)
        AS average_delay_minutes
FROM telemetry_history
WHERE {{is_late}}
GROUP BY 1, 2
ORDER BY total_delayed_events DESC, zone_lat, zone_lon
LIMIT 10
