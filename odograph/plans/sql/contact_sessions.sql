WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER w + INTERVAL 5 MINUTES AS follows_silence
    FROM telemetry_raw
    WHERE vehicle_id IS NOT NULL AND received_at IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY received_at)
),
numbered AS (
    SELECT *, sum(if(follows_silence, 1, 0)) OVER v AS n
    FROM marked
    WINDOW v AS (PARTITION BY vehicle_id ORDER BY received_at)
)
SELECT
    vehicle_id,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at,
    count(*) AS events,
    date_sub(
        'second', max(received_at), lead(min(received_at)) OVER (PARTITION BY vehicle_id ORDER BY n)
    ) AS silence_seconds
FROM numbered
GROUP BY vehicle_id, n
