WITH batch AS {{batch_states}}
SELECT * FROM fleet_current_state ANTI JOIN batch USING (vehicle_id)
UNION ALL
SELECT b.* REPLACE (if(f.vehicle_id IS NULL, false, f.has_no_signal_alarm) AS has_no_signal_alarm)
FROM batch b LEFT JOIN fleet_current_state f ON b.vehicle_id = f.vehicle_id
