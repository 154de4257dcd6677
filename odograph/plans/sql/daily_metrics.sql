WITH exact AS (
    SELECT
        *,
        (try_cast(speed::VARCHAR AS DECIMAL(24, 12)) * 1000000000000)::HUGEINT AS pico_speed,
        try_cast(fuel_level::VARCHAR AS DECIMAL(36, 18)) AS fuel,
        row_number() OVER (ORDER BY event_time, tracking_id NULLS FIRST, ingest_seq) AS place
    FROM {{enrich_events}}
)
SELECT
    event_time::DATE AS operational_date,
    vehicle_id,
    company_id,
    sum(distance_diff_km)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS total_distance_km,
    CASE WHEN bool_and(isfinite(speed)) THEN
        sign(sum(pico_speed))
        * ((abs(sum(pico_speed)) // count(speed) + 5000000000) // 10000000000) / 100
    END AS avg_speed_kmh,
    CASE WHEN bool_and(isfinite(speed)) THEN
        max(speed)::VARCHAR::DECIMAL(18, 2)::DOUBLE
    END AS max_speed_kmh,
    round(arg_min_null(fuel, place) - arg_max_null(fuel, place), 2)::DOUBLE
        AS estimated_fuel_consumption_pct,
    count(*) FILTER (speed > 80) AS overspeed_events_count
FROM exact
GROUP BY 1, 2, 3
