SELECT
    date_trunc('hour', received_at) AS receipt_hour,
    company_id,
    count(*) AS events,
    count(*) FILTER (fault LIKE 'Missing%') AS missing_rows,
    count(*) FILTER (fault LIKE 'Invalid%') AS bad_position_rows,
    count(*) FILTER (fault LIKE 'Impossible%') AS bad_speed_rows,
    count(*) FILTER (fault LIKE 'Event time%') AS future_rows,
    count(*) FILTER (fault IS NULL) AS sound_rows,
    count(*) FILTER (fault IS NULL AND {{is_late}}) AS late_rows
FROM (SELECT *, {{fault}} AS fault FROM telemetry_raw)
GROUP BY ALL
