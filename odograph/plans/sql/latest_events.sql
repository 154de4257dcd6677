SELECT *
FROM {{clean_events}}
QUALIFY 1 = row_number() OVER (
    PARTITION BY vehicle_id ORDER BY event_time DESC, tracking_id DESC NULLS LAST, ingest_seq DESC
)
