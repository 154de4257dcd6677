SELECT * FROM telemetry_history
UNION ALL
SELECT * FROM {{batch_history}} ANTI JOIN telemetry_history USING (tracking_id)
