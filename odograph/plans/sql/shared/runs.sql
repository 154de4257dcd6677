-- The relation `marked`, with a new `run` wherever `continues` is not true.
SELECT *, row_number() OVER r AS place, sum(if(continues, 0, 1)) OVER r AS run
FROM marked
WINDOW r AS (PARTITION BY vehicle_id ORDER BY event_time, tracking_id)
