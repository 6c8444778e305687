SELECT minute_at, count(*) AS waiting, min(sent_at) AS oldest_sent_at
FROM (
  SELECT *, unnest(range(date_trunc('minute', sent_at), received_at, INTERVAL 1 MINUTE)) AS minute_at
  FROM (SELECT min(sent_at) AS sent_at, min(received_at) AS received_at FROM queue_messages GROUP BY message_id))
WHERE minute_at >= sent_at GROUP BY minute_at
