-- uses: deliveries
SELECT building_id, measurement_point_id, instant_flow, instant_heat, supply_temperature,
       return_temperature, cumulative_flow, cumulative_heat, recorded_at
FROM queue_readings WHERE sensor_type = 'heat'
