-- uses: typed_records
deliveries AS (
  SELECT m.*, e.* EXCLUDE (feed, id, body),
         coalesce(sensor_type IN (FROM known_types), false) AS is_known,
         CASE WHEN body_type IS NULL THEN 'malformed_json'
              WHEN body_type <> 'OBJECT' THEN 'not_an_object'
              WHEN tag_type = 'NULL' OR sensor_type = '' OR data_type = 'NULL' THEN 'missing_field'
              WHEN sensor_type IS NULL OR sensor_type NOT IN (FROM known_types) THEN 'unknown_type'
              WHEN has_invalid_record THEN 'bad_record' END AS reason
  FROM queue_messages m
  JOIN envelopes e ON e.feed = 'queue' AND e.id = m.receipt_id
  LEFT JOIN invalid_inputs i ON i.feed = 'queue' AND i.id = m.receipt_id),
queue_readings AS (
  SELECT receipt_id, message_id, sent_at, received_at, r.* EXCLUDE (feed, id)
  FROM deliveries JOIN typed_records r ON feed = 'queue' AND id = receipt_id
  WHERE reason IS NULL)
