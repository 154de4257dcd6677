WITH shifts AS {{driver_shifts}}
SELECT
    driver_id,
    a.vehicle_id AS vehicle_a,
    b.vehicle_id AS vehicle_b,
    greatest(a.shift_start, b.shift_start) AS overlap_start,
    least(a.shift_end, b.shift_end) AS overlap_end,
    date_sub('second', overlap_start, overlap_end) AS overlap_seconds
FROM shifts a JOIN shifts b USING (driver_id)
WHERE a.vehicle_id < b.vehicle_id AND overlap_start < overlap_end
