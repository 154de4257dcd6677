WITH batch AS {{storable_metrics}}
SELECT * FROM daily_operational_metrics ANTI JOIN batch USING (vehicle_id, operational_date)
UNION ALL
SELECT b.* REPLACE (coalesce(d.company_id, b.company_id) AS company_id)
FROM batch b LEFT JOIN daily_operational_metrics d USING (vehicle_id, operational_date)
