SELECT
    ['company_day', 'company', 'day', 'all'][grouping(company_id, operational_date) + 1] AS grain,
    company_id,
    operational_date,
    count(*) AS vehicle_days,
    count(DISTINCT vehicle_id) AS vehicles,
    sum(total_distance_km)::DECIMAL(22, 2) AS total_distance_km,
    sum(overspeed_events_count)::BIGINT AS overspeed_events_count,
    max(max_speed_kmh) AS max_speed_kmh,
    100 * sum(overspeed_events_count) / nullif(sum(total_distance_km)::DOUBLE, 0)
        AS overspeed_per_100_km
FROM daily_operational_metrics
GROUP BY CUBE (company_id, operational_date)
