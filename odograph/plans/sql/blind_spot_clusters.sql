WITH RECURSIVE points AS (
    SELECT tracking_id, latitude, longitude
    FROM telemetry_history
    WHERE {{is_late}} AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
neighbours AS (
    SELECT tracking_id, other
    FROM points
    JOIN points AS o (other, lat0, lon0) ON lat0 BETWEEN latitude - 0.002 AND latitude + 0.002
    WHERE {{km}} <= 0.2
),
core AS (SELECT tracking_id FROM neighbours GROUP BY ALL HAVING count(*) >= 5),
-- Labels spread from the core points that have no lesser core neighbour.
from_core AS (SELECT * FROM neighbours WHERE other IN (SELECT tracking_id FROM core)),
labels AS (
    SELECT tracking_id, tracking_id AS label
    FROM from_core
    GROUP BY tracking_id
    HAVING tracking_id = min(other)
    UNION
    SELECT n.tracking_id, label FROM labels JOIN from_core n ON n.other = labels.tracking_id
)
SELECT
    points.*,
    CASE
        WHEN tracking_id IN (SELECT tracking_id FROM core) THEN 'core'
        WHEN cluster_id IS NOT NULL THEN 'border'
        ELSE 'noise'
    END AS point_role,
    cluster_id
FROM points
LEFT JOIN (SELECT tracking_id, min(label) AS cluster_id FROM labels GROUP BY ALL)
    USING (tracking_id)
