-- uses: typed_records, routes
WITH checked AS (
  SELECT receipt_id, message_id, sensor_type, record_count,
         coalesce(sensor_type IN (FROM known_types) AND data_type <> 'NULL' AND has_invalid_record IS NULL, false) AS is_sound
  FROM relayed_messages
  JOIN envelopes e ON e.feed = 'relayed' AND e.id = receipt_id
  LEFT JOIN invalid_inputs i ON i.feed = 'relayed' AND i.id = receipt_id),
judged AS (
  SELECT *, is_sound AND (record_count = 0 OR sensor_type IN (SELECT sensor_type FROM routes)) AS is_acked FROM checked),
messages AS (
  SELECT message_id, count(*) FILTER (NOT is_acked) AS held_deliveries, bool_or(is_acked) AS was_acked,
         CASE WHEN NOT was_acked THEN min(receipt_id) FILTER (is_sound) END AS receipt_id
  FROM judged GROUP BY message_id)
SELECT m.message_id, held_deliveries,
       CASE WHEN was_acked THEN 'already_acked' WHEN receipt_id IS NULL THEN 'held' ELSE 'recovered' END AS status,
       receipt_id, sensor_type, coalesce(record_count, 0) AS replay_rows
FROM messages m LEFT JOIN judged USING (receipt_id) WHERE held_deliveries > 0
