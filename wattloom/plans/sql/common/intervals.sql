-- uses: stored
intervals AS (
  SELECT *, quantile_disc(micros, 0.5) OVER (PARTITION BY sensor_type, building_id, measurement_point_id) AS usual
  FROM (
    SELECT *, lag(recorded_at) OVER (PARTITION BY sensor_type, building_id, measurement_point_id ORDER BY recorded_at) AS previous_at,
           epoch_us(recorded_at) - epoch_us(previous_at) AS micros
    FROM (SELECT DISTINCT sensor_type, building_id, measurement_point_id, recorded_at FROM stored WHERE recorded_at IS NOT NULL)))
