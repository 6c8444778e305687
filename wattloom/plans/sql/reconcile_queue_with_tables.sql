-- uses: deliveries, stored
WITH queued AS (
  SELECT sensor_type, building_id, measurement_point_id, wire, total_a, total_w, total_pf, r_v, r_a, r_w,
         r_pf, s_v, s_a, s_w, s_pf, t_v, t_a, t_w, t_pf, kwh_sum, kwh_export_sum, value, instant_flow,
         instant_heat, supply_temperature, return_temperature, cumulative_flow, cumulative_heat, pressure,
         temp, recorded_at
  FROM queue_readings WHERE recorded_at IS NOT NULL),
queued_keys AS (SELECT DISTINCT sensor_type, building_id, measurement_point_id, recorded_at FROM queued),
stored_keys AS (SELECT DISTINCT sensor_type, building_id, measurement_point_id, recorded_at, true AS is_stored FROM stored),
unequal_keys AS (
  SELECT DISTINCT sensor_type, building_id, measurement_point_id, recorded_at, true AS is_unequal
  FROM (SELECT * FROM queued EXCEPT (SELECT * FROM queued WHERE false UNION ALL BY NAME SELECT * FROM stored)))
SELECT sensor_type, building_id, count(*) AS queued_keys, count(*) FILTER (is_unequal IS NULL) AS matched,
       count(*) FILTER (is_stored AND is_unequal) AS different, count(*) FILTER (is_stored IS NULL) AS missing
FROM queued_keys NATURAL LEFT JOIN stored_keys NATURAL LEFT JOIN unequal_keys
GROUP BY ALL
