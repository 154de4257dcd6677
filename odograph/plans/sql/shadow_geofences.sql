WITH directions AS (
    SELECT
        cluster_id,
        h.*,
        sum(cos(radians(h.latitude)) * cos(radians(h.longitude))) OVER cluster AS x,
        sum(cos(radians(h.latitude)) * sin(radians(h.longitude))) OVER cluster AS y,
        sum(sin(radians(h.latitude))) OVER cluster AS z
    FROM {{blind_spot_clusters}} JOIN telemetry_history h USING (tracking_id)
    WHERE cluster_id IS NOT NULL
    WINDOW cluster AS (PARTITION BY cluster_id)
)
SELECT
    cluster_id,
    count(*) AS events,
    count(DISTINCT vehicle_id) AS vehicles,
    any_value(lat0) AS centre_lat,
    any_value(lon0) AS centre_lon,
    max({{km}}) + 0.2 AS radius_km,
    median({{delay_us}}) / 6e7 AS median_delay_minutes
FROM (
    SELECT *, degrees(atan2(z, sqrt(x * x + y * y))) AS lat0, degrees(atan2(y, x)) AS lon0
    FROM directions
)
GROUP BY ALL
