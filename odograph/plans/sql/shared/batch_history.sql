-- What the feed, as one batch, would put into an empty history table.
WITH unrounded AS (
    SELECT * EXCLUDE (ingest_seq) REPLACE (
        distance_diff_km::VARCHAR::DECIMAL(10, 4) AS distance_diff_km,
        time_diff_seconds::INT AS time_diff_seconds
    )
    FROM {{storable_events}}
    WHERE time_diff_seconds <= 2147483647
    QUALIFY 1 = row_number() OVER (
        PARTITION BY lower(tracking_id) ORDER BY vehicle_id, event_time, tracking_id, ingest_seq
    )
)
SELECT *, {{load_time}} AS processed_at FROM {{in_stored_types}}
