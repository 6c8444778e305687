-- uses: samples
steps AS (
  SELECT *, lag(recorded_at) OVER series AS previous_at, lag(value) OVER series AS previous_value,
         lead(recorded_at) OVER series AS next_at, lead(value) OVER series AS next_value,
         CASE WHEN value < previous_value THEN 0 ELSE value - previous_value END AS rise
  FROM samples WINDOW series AS (PARTITION BY sensor_type, measure, building_id, measurement_point_id ORDER BY recorded_at))
