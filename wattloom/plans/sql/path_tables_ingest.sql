-- uses: loads, stored
SELECT sensor_type, building_id, measurement_point_id, wire, total_a, total_w, total_pf, r_v, r_a, r_w,
       r_pf, s_v, s_a, s_w, s_pf, t_v, t_a, t_w, t_pf, kwh_sum, kwh_export_sum, value, instant_flow,
       instant_heat, supply_temperature, return_temperature, cumulative_flow, cumulative_heat, pressure,
       temp, recorded_at
FROM (FROM stored UNION ALL BY NAME FROM bulk_readings)
