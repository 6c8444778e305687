-- uses: deliveries
SELECT building_id, measurement_point_id, cumulative_flow, instant_flow, pressure, temp, recorded_at
FROM queue_readings WHERE sensor_type = 'gas'
