-- uses: typed_records
SELECT id AS receipt_id, position, sensor_type, fault AS reason, CASE WHEN fault <> 'bad_shape' THEN field END AS field
FROM bound_fields
WHERE feed = 'queue' AND sensor_type IN (FROM known_types) AND fault IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, position ORDER BY fault = 'bad_measure', place) = 1
