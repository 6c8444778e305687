-- uses: typed_records, routes
WITH checked AS (
  SELECT receipt_id, message_id, sensor_type, record_count,
         1 + (received_at >= TIMESTAMPTZ '2024-03-05 00:00:00Z')::INTEGER
           + (received_at >= TIMESTAMPTZ '2024-03-06 00:00:00Z')::INTEGER AS came_in,
         coalesce(sensor_type IN (FROM known_types) AND data_type <> 'NULL' AND has_invalid_record IS NULL, false) AS is_sound
  FROM relayed_messages
  JOIN envelopes e ON e.feed = 'relayed' AND e.id = receipt_id
  LEFT JOIN invalid_inputs i ON i.feed = 'relayed' AND i.id = receipt_id),
judged AS (
  SELECT *, is_sound AND (record_count = 0 OR sensor_type IN (SELECT sensor_type FROM routes)) AS is_acked
  FROM checked),
tried AS (
  SELECT number AS "load", message_id, count(*) AS deliveries,
         arg_min(record_count, receipt_id) FILTER (is_sound) AS readings
  FROM judged JOIN (VALUES (1), (2), (3)) AS loads(number) ON came_in <= number
  GROUP BY ALL HAVING NOT bool_or(is_acked OR (is_sound AND came_in < number)))
SELECT "load", sum(deliveries)::BIGINT AS deliveries_tried, count(*) AS messages_tried, count(readings) AS recovered,
       coalesce(sum(readings), 0)::BIGINT AS replay_rows
FROM tried GROUP BY "load"
