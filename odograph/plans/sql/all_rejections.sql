WITH complete AS (
    SELECT
        *,
        latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AS on_globe,
        row_number() OVER (
            PARTITION BY tracking_id, vehicle_id, event_time, event_type ORDER BY ingest_seq
        ) AS copy_no
    FROM telemetry_raw
    WHERE COLUMNS(['vehicle_id', 'event_time', 'latitude', 'longitude']) IS NOT NULL
)
SELECT ingest_seq, tracking_id, 'A' AS rule_code, 'Missing required fields' AS error_reason
FROM telemetry_raw ANTI JOIN complete USING (ingest_seq)
UNION ALL
SELECT ingest_seq, tracking_id, 'B', 'Invalid GPS coordinates' FROM complete WHERE NOT on_globe
UNION ALL
SELECT ingest_seq, tracking_id, 'C', 'Impossible speed (>150 km/h)'
FROM complete WHERE on_globe AND speed > 150
UNION ALL
SELECT ingest_seq, tracking_id, 'D', 'Duplicate event' FROM complete WHERE copy_no > 1
UNION ALL
SELECT ingest_seq, tracking_id, 'E', 'Event time > received_at'
FROM complete WHERE event_time > received_at
