SELECT 'duplicate_rows' AS measure, count(*) AS total FROM {{duplicate_rows}}
UNION ALL SELECT 'future_events', count(*) FROM {{future_events}}
UNION ALL SELECT 'invalid_coordinates', count(*) FROM {{invalid_coordinates}}
UNION ALL SELECT 'impossible_speeds', count(*) FROM {{impossible_speeds}}
UNION ALL SELECT 'late_events', count(*) FROM {{late_events}}
UNION ALL SELECT 'weak_coverage_zones', count(*) FROM {{weak_coverage_zones}}
UNION ALL SELECT 'driver_changes_raw', count(*) FROM {{driver_changes_raw}}
UNION ALL SELECT 'odometer_resets', count(*) FROM {{odometer_resets}}
