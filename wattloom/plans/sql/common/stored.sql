stored AS (
  SELECT 'gems' AS sensor_type, * FROM gems_readings
  UNION ALL BY NAME SELECT 'iaq' AS sensor_type, * FROM iaq_readings
  UNION ALL BY NAME SELECT 'heat' AS sensor_type, * FROM heat_readings
  UNION ALL BY NAME SELECT 'gas' AS sensor_type, * FROM gas_readings
  UNION ALL BY NAME SELECT 'test' AS sensor_type, * FROM test_readings)
