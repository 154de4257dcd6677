WITH texts AS (
    SELECT
        file_name,
        line_no,
        fields[list_position(header, 'tracking_id')] AS tracking_id,
        fields[list_position(header, 'vehicle_id')] AS vehicle_id,
        fields[list_position(header, 'company_id')] AS company_id,
        fields[list_position(header, 'route_id')] AS route_id,
        fields[list_position(header, 'driver_id')] AS driver_id,
        fields[list_position(header, 'event_time')] AS event_time,
        fields[list_position(header, 'received_at')] AS received_at,
        fields[list_position(header, 'latitude')] AS latitude,
        fields[list_position(header, 'longitude')] AS longitude,
        fields[list_position(header, 'speed')] AS speed,
        fields[list_position(header, 'fuel_level')] AS fuel_level,
        fields[list_position(header, 'battery_level')] AS battery_level,
        fields[list_position(header, 'odometer_km')] AS odometer_km,
        fields[list_position(header, 'passenger_count')] AS passenger_count,
        fields[list_position(header, 'event_type')] AS event_type,
        fields IS NULL AS is_misshapen
    FROM {{csv_lines}}
    WHERE is_record
),
judged AS (
    SELECT
        * EXCLUDE (is_misshapen, is_readable),
        CASE WHEN is_misshapen THEN 'shape' WHEN NOT is_readable THEN 'value' END AS problem
    FROM {{typed_texts}}
)
SELECT * FROM judged WHERE problem IS NULL
UNION ALL BY NAME
SELECT file_name, line_no, problem FROM judged WHERE problem IS NOT NULL
