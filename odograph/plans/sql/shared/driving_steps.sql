SELECT *
FROM {{fuel_steps}}
WHERE speed > 0 AND fuel_drop > -5 AND fuel_drop < 5 AND distance_diff_km > 0
    AND distance_diff_km::DECIMAL(30, 4) * 24000000 <= gap_us
