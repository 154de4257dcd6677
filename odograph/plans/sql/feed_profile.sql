SELECT * FROM {{anomaly_counts}}
UNION ALL SELECT 'rows', count(*) FROM telemetry_raw
UNION ALL SELECT 'columns', count(*) FROM {{null_counts}}
UNION ALL SELECT 'null_' || column_name, null_count FROM {{null_counts}}
