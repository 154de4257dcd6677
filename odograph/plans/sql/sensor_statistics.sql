WITH readings AS (
    SELECT
        unnest(['speed', 'fuel_level', 'battery_level', 'odometer_km']) AS column_name,
        unnest([speed, fuel_level, battery_level, odometer_km]) AS reading
    FROM telemetry_raw
)
SELECT
    column_name,
    count(x) AS value_count,
    count(*) FILTER (reading IS NULL) AS null_count,
    avg(x) AS mean_value,
    stddev_samp(x) AS std_value,
    min(x) AS min_value,
    quantile_disc(x, 0.25) AS p25,
    quantile_disc(x, 0.5) AS p50,
    quantile_disc(x, 0.75) AS p75,
    max(x) AS max_value
FROM (SELECT *, CASE WHEN isfinite(reading) THEN reading END AS x FROM readings)
GROUP BY ALL
