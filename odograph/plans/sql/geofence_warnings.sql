WITH circles AS (
    SELECT cluster_id, radius_km, centre_lat AS lat0, centre_lon AS lon0 FROM {{shadow_geofences}}
),
near AS (
    SELECT vehicle_id, cluster_id, {{km}} - radius_km AS gap
    FROM fleet_current_state, circles
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND gap <= 0.5
)
SELECT
    vehicle_id,
    operational_state,
    count(cluster_id) AS geofences_near,
    first(cluster_id ORDER BY gap, cluster_id) AS cluster_id,
    min(gap) AS gap_km,
    CASE WHEN gap_km IS NULL THEN 'clear' WHEN gap_km > 0 THEN 'near' ELSE 'inside' END AS warning,
    coalesce(has_no_signal_alarm, false) AND gap_km IS NULL AS unexplained_silence
FROM fleet_current_state LEFT JOIN near USING (vehicle_id)
GROUP BY vehicle_id, operational_state, has_no_signal_alarm
