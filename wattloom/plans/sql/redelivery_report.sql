-- uses: deliveries
SELECT sensor_type, first_at::DATE AS day, count(*) FILTER (is_first) AS messages,
       count(*) FILTER (NOT is_first) AS redeliveries, sum(record_count) FILTER (is_first)::BIGINT AS first_rows,
       coalesce(sum(record_count) FILTER (NOT is_first), 0)::BIGINT AS repeated_rows,
       max(epoch_us(received_at) - epoch_us(first_at)) / 1e6 AS longest_repeat_seconds
FROM (
  SELECT *, min(received_at) OVER message AS first_at, row_number() OVER message = 1 AS is_first
  FROM deliveries WHERE reason IS NULL
  WINDOW message AS (PARTITION BY message_id, body ORDER BY received_at))
GROUP BY ALL
