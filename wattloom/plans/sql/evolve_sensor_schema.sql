-- uses: typed_records
WITH bound AS (
  SELECT id, CASE WHEN record_type = 'OBJECT'
                  THEN [record -> key FOR key IN ['building_id', 'measurement_point_id', 'value', 'rssi', 'battery', 'recorded_at']]
                  WHEN json_array_length(record) = 6 THEN json_extract(record, '$[*]')
                  WHEN json_array_length(record) = 4 THEN [record -> 0, record -> 1, record -> 2, NULL, NULL, record -> 3]
             END AS items
  FROM raw_records WHERE feed = 'queue' AND sensor_type = 'iaq'),
typed AS (
  SELECT id, items[1] ->> '$' AS building_id, items[2] ->> '$' AS measurement_point_id, items[6] ->> '$' AS time_text,
         [try_cast(item ->> '$' AS DOUBLE) FOR item IN items[3:5]] AS numbers,
         list_bool_and([coalesce(json_type(item), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') FOR item IN items[3:5]])
           AND building_id IS NOT NULL AND measurement_point_id IS NOT NULL AND time_text IS NOT NULL AS is_valid
  FROM bound),
instants AS (SELECT DISTINCT time_text, recorded_at FROM typed_records)
SELECT building_id, measurement_point_id, value, NULL::DOUBLE AS rssi, NULL::DOUBLE AS battery, recorded_at FROM iaq_readings
UNION ALL
SELECT building_id, measurement_point_id, numbers[1], numbers[2], numbers[3], recorded_at
FROM typed LEFT JOIN instants USING (time_text) WHERE id NOT IN (SELECT id FROM typed WHERE is_valid IS NOT true)
