-- uses: deliveries, routes
-- Replays are numbered from 0, on 4 March. One that is first due at replay d is tried at d, d + 1 and d + 3.
WITH waiting AS (
  SELECT message_id, max(received_at) AS due_at, arg_min(record_count, receipt_id) FILTER (reason IS NULL) AS readings,
         greatest(0, ceil((epoch_us(due_at) - epoch_us(TIMESTAMP '2024-03-04')) / 86400e6))::INTEGER AS first_try
  FROM deliveries GROUP BY message_id
  HAVING NOT bool_or(reason IS NULL AND (record_count = 0 OR sensor_type IN (SELECT sensor_type FROM routes)))),
tried AS (
  SELECT *, [first_try, first_try + 1, first_try + 3] AS tries, len([t FOR t IN tries IF t <= 4]) AS in_time,
         CASE WHEN readings IS NOT NULL THEN [t FOR t IN tries IF t BETWEEN 2 AND 4][1] END AS recovered_in
  FROM waiting)
SELECT message_id,
       CASE WHEN recovered_in IS NOT NULL THEN 'recovered' WHEN in_time = 3 THEN 'parked' ELSE 'waiting' END AS status,
       coalesce(list_position(tries, recovered_in), in_time)::INTEGER AS attempts,
       CASE WHEN status <> 'waiting' THEN NULL WHEN attempts = 0 THEN due_at
            ELSE TIMESTAMPTZ '2024-03-04 00:00:00Z' + to_days(tries[attempts + 1]) END AS next_try_at,
       CASE WHEN status = 'recovered' THEN readings ELSE 0 END AS replay_rows
FROM tried
