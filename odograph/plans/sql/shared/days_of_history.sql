-- The daily measures of the events that a relation named events holds.
SELECT
    vehicle_id,
    operational_date,
    first_company,
    round(km, 2) AS km,
    round(centi_speeds / n)::BIGINT * 0.01 AS mean_speed,
    top_speed,
    coalesce(levels[1] - levels[-1], 0) AS fuel_use,
    speeding
FROM (
    SELECT
        vehicle_id,
        event_time::DATE AS operational_date,
        first(company_id ORDER BY event_time, tracking_id) AS first_company,
        coalesce(sum(distance_diff_km), 0) AS km,
        (sum(speed) * 100)::BIGINT AS centi_speeds,
        count(*) AS n,
        max(speed) AS top_speed,
        list(fuel_level ORDER BY event_time, tracking_id) FILTER (fuel_level IS NOT NULL) AS levels,
        count(*) FILTER (speed > 80) AS speeding
    FROM events
    GROUP BY 1, 2
)
WHERE abs(fuel_use) < 1000
