WITH texts AS (
    SELECT id AS quarantine_id, * EXCLUDE (id, error_reason, quarantined_at)
    FROM quarantine_events
    WHERE error_reason = 'Duplicate event'
),
unrounded AS (
    SELECT * EXCLUDE (is_readable)
    FROM {{typed_texts}}
    WHERE is_readable AND {{fault}} IS NULL AND len({{violations}}) = 0
    QUALIFY quarantine_id = min(quarantine_id) OVER (PARTITION BY lower(tracking_id))
)
SELECT * FROM {{in_stored_types}} ANTI JOIN telemetry_history USING (tracking_id)
