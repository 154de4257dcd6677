SELECT
    coalesce(try_cast(latitude::VARCHAR AS DECIMAL(18, 3))::DOUBLE, latitude) AS zone_lat,
    coalesce(try_cast(longitude::VARCHAR AS DECIMAL(18, 3))::DOUBLE, longitude) AS zone_lon,
    count(*) AS total_delayed_events,
    avg(delay_microseconds) / 1e6 AS average_delay_seconds
FROM {{late_events}}
GROUP BY ALL
ORDER BY total_delayed_events DESC, zone_lat NULLS FIRST, zone_lon NULLS FIRST
