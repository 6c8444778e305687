-- uses: deliveries, submissions, loads
SELECT building_id, measurement_point_id, value, recorded_at,
       count(*) FILTER (feed = 'queue') AS from_queue, count(*) FILTER (feed = 'direct') AS from_direct,
       count(*) FILTER (feed = 'decoded') AS from_decoded, count(*) FILTER (feed = 'bulk') AS from_bulk
FROM (SELECT 'queue' AS feed, * FROM queue_readings UNION ALL BY NAME SELECT * FROM direct_readings
      UNION ALL BY NAME SELECT * FROM decoded_readings UNION ALL BY NAME SELECT * FROM bulk_readings)
WHERE sensor_type = 'iaq' GROUP BY ALL
