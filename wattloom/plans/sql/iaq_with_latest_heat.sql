SELECT i.* EXCLUDE (n), h.measurement_point_id AS heat_point_id, h.recorded_at AS heat_recorded_at, supply_temperature
FROM (SELECT *, row_number() OVER () AS n FROM iaq_readings) i
LEFT JOIN (SELECT * FROM heat_readings WHERE isfinite(supply_temperature)) h
  ON h.building_id = i.building_id AND h.recorded_at BETWEEN i.recorded_at - INTERVAL 2 HOUR AND i.recorded_at
QUALIFY row_number() OVER (PARTITION BY n ORDER BY h.recorded_at DESC, h.measurement_point_id, supply_temperature DESC) = 1
