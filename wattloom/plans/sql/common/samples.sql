-- uses: stored_values
samples AS (
  SELECT sensor_type, measure, building_id, measurement_point_id, recorded_at, max(value) AS value
  FROM stored_values WHERE recorded_at IS NOT NULL AND isfinite(value) GROUP BY ALL),
power AS (SELECT building_id, measurement_point_id, recorded_at, value FROM samples WHERE measure = 'total_w'),
air AS (SELECT building_id, measurement_point_id, recorded_at, value FROM samples WHERE sensor_type = 'iaq'),
signals AS (
  SELECT * FROM samples
  WHERE sensor_type || ' ' || measure IN ('gems total_w', 'iaq value', 'heat instant_heat', 'gas instant_flow'))
