-- uses: fields, stored
stored_values AS (
  SELECT sensor_type, building_id, measurement_point_id, recorded_at, measure, amount AS value
  FROM stored
  UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (sensor_type, building_id, measurement_point_id, recorded_at))))
  WHERE (sensor_type, measure) IN (SELECT (sensor_type, field) FROM fields))
