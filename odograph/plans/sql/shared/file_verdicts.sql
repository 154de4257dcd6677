-- Per daily file and id: its rows, and the reason for rejecting it, if any.
WITH judged AS (
    SELECT *, {{fault}} AS fault, count(*) OVER copies > 1 AS is_repeated
    FROM telemetry_raw
    WINDOW copies AS (PARTITION BY file_date, tracking_id, vehicle_id, event_time, event_type)
)
SELECT file_date, count(*) AS n, coalesce(
    any_value(fault) FILTER (fault LIKE 'Missing%'),
    any_value(fault) FILTER (fault LIKE 'Invalid%'),
    any_value(fault) FILTER (fault LIKE 'Impossible%'),
    any_value('Duplicate event') FILTER (is_repeated),
    any_value(fault)
) AS error_reason
FROM judged
GROUP BY file_date, tracking_id
