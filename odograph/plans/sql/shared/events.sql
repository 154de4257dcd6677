SELECT * EXCLUDE (file_date) FROM telemetry_raw
