SELECT
    vehicle_id,
    last_received_at,
    date_sub('second', last_received_at, TIMESTAMP '2024-03-06') AS silent_seconds,
    coalesce(last_received_at < TIMESTAMP '2024-03-05', true) AS has_no_signal_alarm,
    f.has_no_signal_alarm AS previous_alarm
FROM fleet_current_state f
LEFT JOIN (
    SELECT vehicle_id, max(received_at) AS last_received_at
    FROM telemetry_history
    WHERE received_at <= TIMESTAMP '2024-03-06'
    GROUP BY ALL
) USING (vehicle_id)
