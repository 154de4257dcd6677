SELECT *
FROM {{sound_events}}
WHERE lower(tracking_id) NOT IN (SELECT lower(tracking_id) FROM telemetry_history)
    AND tracking_id IS NOT NULL
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY lower(tracking_id))
