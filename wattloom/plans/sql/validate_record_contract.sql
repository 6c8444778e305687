-- uses: fields, raw_records
WITH checked AS (SELECT * FROM raw_records WHERE feed = 'queue' AND sensor_type IN (FROM known_types))
SELECT id AS receipt_id, position, '*' AS field, sensor_type, 'not_an_object' AS violation
FROM checked WHERE record_type <> 'OBJECT'
UNION ALL
SELECT id, position, field, sensor_type,
       CASE WHEN NOT list_contains(json_keys(record), field) THEN 'missing'
            WHEN NOT is_measure THEN CASE WHEN json_type(record, field) <> 'VARCHAR' THEN 'not_a_string' END
            WHEN json_type(record, field) IN ('ARRAY', 'OBJECT')
              OR (json_type(record, field) = 'VARCHAR' AND try_cast(record ->> field AS DOUBLE) IS NULL) THEN 'not_a_number'
       END AS violation
FROM checked JOIN fields USING (sensor_type)
WHERE record_type = 'OBJECT' AND violation IS NOT NULL
