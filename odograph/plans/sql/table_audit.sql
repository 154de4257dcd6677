SELECT 'quarantine_events' AS table_name, count(*) AS row_count, NULL::DECIMAL(24, 4) AS distance_km
FROM quarantine_events
UNION ALL
SELECT 'telemetry_history', count(*), coalesce(sum(distance_diff_km), 0)::DECIMAL(24, 4)
FROM telemetry_history
UNION ALL
SELECT 'fleet_current_state', count(*), NULL FROM fleet_current_state
UNION ALL
SELECT 'daily_operational_metrics', count(*), coalesce(sum(total_distance_km), 0)::DECIMAL(24, 4)
FROM daily_operational_metrics
