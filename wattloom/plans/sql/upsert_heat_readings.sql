-- uses: deliveries
WITH winners AS (
  SELECT building_id, measurement_point_id, instant_flow, instant_heat, supply_temperature,
         return_temperature, cumulative_flow, cumulative_heat, recorded_at
  FROM queue_readings WHERE sensor_type = 'heat' AND recorded_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY building_id, measurement_point_id, recorded_at
                             ORDER BY sent_at DESC, receipt_id DESC, position DESC) = 1)
SELECT * FROM winners
UNION ALL
SELECT * FROM heat_readings ANTI JOIN winners USING (building_id, measurement_point_id, recorded_at)
