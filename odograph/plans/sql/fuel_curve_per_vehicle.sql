SELECT
    vehicle_id,
    count(*) AS driving_steps,
    any_value(slope) AS pct_per_km,
    any_value(intercept) AS intercept_pct,
    sqrt(avg((fuel_drop - intercept - slope * distance_diff_km) ^ 2)) AS rmse_pct
FROM (
    SELECT
        *,
        regr_slope(fuel_drop, distance_diff_km) OVER (PARTITION BY vehicle_id) AS slope,
        regr_intercept(fuel_drop, distance_diff_km) OVER (PARTITION BY vehicle_id) AS intercept
    FROM {{driving_steps}}
)
GROUP BY ALL
HAVING count(*) >= 10 AND count(DISTINCT distance_diff_km) > 1
