WITH unrounded AS (
    SELECT * EXCLUDE (ingest_seq)
    FROM {{sound_events}}
    WHERE len({{violations}}) = 0
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY lower(tracking_id))
),
stored AS {{in_stored_types}}
SELECT
    * EXCLUDE (new_distance, new_seconds, new_reset),
    new_distance AS distance_diff_km,
    new_seconds AS time_diff_seconds,
    new_reset AS is_odometer_reset
FROM {{recomputed}}
