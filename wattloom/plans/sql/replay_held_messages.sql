-- uses: deliveries, routes
WITH first_pass AS (
  SELECT receipt_id, message_id,
         reason IS NULL AND (record_count = 0 OR sensor_type IN (SELECT sensor_type FROM routes)) AS is_acked
  FROM deliveries),
replayed AS (SELECT min(receipt_id) AS receipt_id FROM first_pass GROUP BY message_id HAVING NOT bool_or(is_acked))
SELECT sensor_type, building_id, count(*) FILTER (is_acked) AS first_pass_rows,
       count(*) FILTER (NOT is_acked) AS replay_rows, count(*) AS final_rows
FROM queue_readings JOIN first_pass USING (receipt_id)
WHERE is_acked OR receipt_id IN (FROM replayed)
GROUP BY sensor_type, building_id
