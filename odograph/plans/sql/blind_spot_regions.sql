WITH RECURSIVE cells AS (
    SELECT
        round(latitude, 3)::DECIMAL(7, 3) AS zone_lat,
        if(round(longitude, 3) = 180, -180, round(longitude, 3))::DECIMAL(7, 3) AS zone_lon,
        count(*) FILTER ({{is_late}}) AS late_events
    FROM telemetry_history
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY ALL
    HAVING late_events >= 2 AND 2 * late_events >= count(*)
),
reachable AS (
    SELECT *, zone_lat AS lat, zone_lon AS lon, late_events AS events FROM cells
    UNION
    SELECT r.zone_lat, r.zone_lon, r.late_events, c.*
    FROM reachable r
    JOIN cells c ON abs(c.zone_lat - r.lat) <= 0.001
        AND abs(c.zone_lon - r.lon) IN (0, 0.001, 359.999)
)
SELECT
    zone_lat,
    zone_lon,
    late_events,
    min(lat) AS region_lat,
    first(lon ORDER BY lat, lon) AS region_lon,
    count(*) AS region_cells,
    sum(events)::BIGINT AS region_late_events
FROM reachable
GROUP BY ALL
