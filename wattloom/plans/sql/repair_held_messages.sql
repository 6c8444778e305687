-- uses: deliveries
SELECT id AS receipt_id, position, sensor_type, building_id, measurement_point_id, wire, total_a, total_w,
       total_pf, r_v, r_a, r_w, r_pf, s_v, s_a, s_w, s_pf, t_v, t_a, t_w, t_pf, kwh_sum, kwh_export_sum,
       value, instant_flow, instant_heat, supply_temperature, return_temperature, cumulative_flow,
       cumulative_heat, pressure, temp, recorded_at
FROM typed_records ANTI JOIN invalid_inputs USING (feed, id)
WHERE feed = 'repaired' AND sensor_type IN (FROM known_types)
  AND id IN (SELECT receipt_id FROM deliveries WHERE reason IS NOT NULL)
