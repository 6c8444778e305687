-- uses: typed_records
submissions AS (
  SELECT id AS envelope_id, sensor_type, envelope_building, body_type,
         coalesce(json(tag)::VARCHAR, 'null') IN ('null', '""', '[]', '{}', '0', '0.0', 'false') AS lacks_sensor_type,
         coalesce(json(building)::VARCHAR, 'null') IN ('null', '""', '[]', '{}', '0', '0.0', 'false') AS lacks_building_id,
         coalesce(json(data)::VARCHAR, 'null') IN ('null', '""', '[]', '{}', '0', '0.0', 'false') AS lacks_data,
         CASE WHEN body IS NULL THEN 'not_text'
              WHEN body_type IS NULL THEN 'malformed_json'
              WHEN body_type <> 'OBJECT' THEN 'not_an_object'
              WHEN lacks_sensor_type OR lacks_building_id OR lacks_data THEN 'missing_field'
              WHEN sensor_type IS NULL OR sensor_type NOT IN (FROM known_types) THEN 'unknown_type'
              WHEN data_type <> 'ARRAY' OR has_invalid_record THEN 'bad_record' END AS reason
  FROM envelopes LEFT JOIN invalid_inputs USING (feed, id) WHERE feed = 'direct'),
direct_readings AS (
  SELECT * FROM typed_records WHERE feed = 'direct' AND id IN (SELECT envelope_id FROM submissions WHERE reason IS NULL))
