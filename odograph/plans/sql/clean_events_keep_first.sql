SELECT *, ingest_seq NOT IN (SELECT ingest_seq FROM {{clean_events}}) AS is_recovered
FROM {{sound_events}}
QUALIFY ingest_seq = min(ingest_seq) OVER (
    PARTITION BY tracking_id, vehicle_id, event_time, event_type
)
