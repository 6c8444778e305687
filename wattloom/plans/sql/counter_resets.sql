-- uses: steps
SELECT sensor_type, building_id, measurement_point_id, measure, recorded_at, value, previous_at, previous_value
FROM steps
WHERE measure IN ('kwh_sum', 'kwh_export_sum', 'cumulative_flow', 'cumulative_heat') AND value < previous_value
