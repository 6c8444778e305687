SELECT building_id, measurement_point_id, recorded_at::DATE AS day, count(*) AS readings,
       avg(voltage) AS mean_voltage_imbalance, max(voltage) AS max_voltage_imbalance, avg(current) AS mean_current_imbalance,
       count(*) FILTER (isfinite(total_pf) AND total_pf < 0.9) AS low_pf_readings
FROM (
  SELECT *, (r_v + s_v + t_v) / 3 AS mean_v, (r_a + s_a + t_a) / 3 AS mean_a,
         CASE WHEN r_v = s_v AND s_v = t_v THEN 0
              ELSE greatest(abs(r_v - mean_v), abs(s_v - mean_v), abs(t_v - mean_v)) / mean_v END AS voltage,
         CASE WHEN r_a = s_a AND s_a = t_a THEN 0
              ELSE greatest(abs(r_a - mean_a), abs(s_a - mean_a), abs(t_a - mean_a)) / mean_a END AS current
  FROM (SELECT DISTINCT * FROM gems_readings)
  WHERE recorded_at IS NOT NULL AND isfinite(r_v + s_v + t_v + r_a + s_a + t_a) AND least(r_v, s_v, t_v, r_a, s_a, t_a) > 0)
GROUP BY ALL
