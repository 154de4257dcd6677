SELECT
    d.vehicle_id, d.operational_date, d.total_distance_km, d.estimated_fuel_consumption_pct,
    that_day.*, week_before.*
FROM daily_operational_metrics d,
LATERAL (
    SELECT
        count(*) AS events,
        count(DISTINCT driver_id) AS drivers,
        avg({{is_late}}::INT) AS late_share,
        avg((speed <= 0)::INT) AS stopped_share
    FROM telemetry_history h
    WHERE h.vehicle_id = d.vehicle_id AND h.event_time::DATE = d.operational_date
) that_day,
LATERAL (
    SELECT
        count(*) AS prior_days,
        avg(p.total_distance_km::DOUBLE) AS prior_distance_km,
        avg(p.estimated_fuel_consumption_pct::DOUBLE) AS prior_fuel_pct
    FROM daily_operational_metrics p
    WHERE p.vehicle_id = d.vehicle_id AND d.operational_date - p.operational_date BETWEEN 1 AND 7
) week_before
