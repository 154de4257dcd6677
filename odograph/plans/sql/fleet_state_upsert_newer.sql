WITH batch AS {{batch_states}}
SELECT *, 'untouched' AS merge_action FROM fleet_current_state ANTI JOIN batch USING (vehicle_id)
UNION ALL
SELECT *, 'inserted' FROM batch ANTI JOIN fleet_current_state USING (vehicle_id)
UNION ALL
SELECT f.*, 'ignored'
FROM batch b JOIN fleet_current_state f USING (vehicle_id)
WHERE b.event_time <= f.event_time
UNION ALL
SELECT b.* REPLACE (f.has_no_signal_alarm AS has_no_signal_alarm), 'updated'
FROM batch b JOIN fleet_current_state f USING (vehicle_id)
WHERE b.event_time > f.event_time
