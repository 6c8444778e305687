-- uses: loads
SELECT building_id, measurement_point_id, cumulative_flow, instant_flow, pressure, temp, recorded_at
FROM bulk_readings ANTI JOIN gas_readings USING (building_id, measurement_point_id, recorded_at)
WHERE sensor_type = 'gas' AND recorded_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY building_id, measurement_point_id, recorded_at ORDER BY id, position) = 1
