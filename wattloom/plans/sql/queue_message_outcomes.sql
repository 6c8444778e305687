-- uses: deliveries
SELECT receipt_id, message_id, CASE WHEN reason IS NULL THEN 'acked' ELSE 'held' END AS status, reason,
       CASE WHEN reason IS NULL THEN record_count ELSE 0 END AS row_count,
       CASE WHEN reason IS NOT NULL THEN body END AS body
FROM deliveries
