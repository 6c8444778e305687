-- uses: deliveries
SELECT message_id, deliveries, polls, first_received_at, last_received_at, body, same_body_messages
FROM (
  SELECT message_id, count(*) AS deliveries, count(DISTINCT poll_id) AS polls, min(received_at) AS first_received_at,
         max(received_at) AS last_received_at, arg_min(body, receipt_id) AS body
  FROM deliveries GROUP BY message_id HAVING count(*) >= 3 AND count(reason) = count(*))
JOIN (SELECT body, count(DISTINCT message_id) AS same_body_messages FROM queue_messages GROUP BY body) USING (body)
