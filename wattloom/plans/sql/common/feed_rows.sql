-- uses: deliveries, submissions, loads, stored
-- The stored rows, and the readings that each feed would add to them.
feed_rows AS (
  SELECT 'stored' AS feed, * FROM stored UNION ALL BY NAME SELECT 'queue' AS feed, * FROM queue_readings
  UNION ALL BY NAME SELECT * FROM direct_readings UNION ALL BY NAME SELECT * FROM decoded_readings
  UNION ALL BY NAME SELECT * FROM bulk_readings)
