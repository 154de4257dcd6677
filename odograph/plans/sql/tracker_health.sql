SELECT
    vehicle_id,
    count(*) AS events,
    count(*) FILTER (event_time IS NULL OR latitude IS NULL OR longitude IS NULL) AS missing_rows,
    count(*) FILTER (latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180)
        AS bad_position_rows,
    count(*) FILTER (speed NOT BETWEEN 0 AND 150) AS bad_speed_rows,
    count(*) FILTER (event_time > received_at) AS future_rows,
    count(*) FILTER ({{is_late}}) AS late_rows,
    count(tracking_id) FILTER (copy_no > 1) AS repeat_rows,
    count(*) FILTER (event_time < time0) AS out_of_order_rows
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY vehicle_id, tracking_id ORDER BY ingest_seq) AS copy_no,
        lag(event_time IGNORE NULLS) OVER (PARTITION BY vehicle_id ORDER BY ingest_seq) AS time0
    FROM telemetry_raw
    WHERE vehicle_id IS NOT NULL
)
GROUP BY ALL
