-- uses: deliveries
SELECT building_id, measurement_point_id, wire, total_a, total_w, total_pf, r_v, r_a, r_w, r_pf, s_v, s_a,
       s_w, s_pf, t_v, t_a, t_w, t_pf, kwh_sum, kwh_export_sum, recorded_at
FROM queue_readings WHERE sensor_type = 'gems'
UNION ALL BY NAME
SELECT * FROM gems_readings
