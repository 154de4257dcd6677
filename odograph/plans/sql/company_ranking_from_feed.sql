WITH telemetry_history AS {{batch_history}}
SELECT * FROM {{company_distance_ranking}}
ORDER BY total_distance_km DESC, company_id
