-- uses: deliveries
SELECT poll_id, sensor_type, status, deliveries, records,
       CASE WHEN status = 'written' THEN records ELSE 0 END AS rows_written,
       CASE WHEN status = 'failed' THEN 0 ELSE deliveries END AS acknowledged
FROM (
  SELECT poll_id, sensor_type, count(*) AS deliveries,
         sum(CASE WHEN data_type = 'ARRAY' THEN record_count ELSE 1 END)::BIGINT AS records,
         CASE WHEN count(reason) > 0 THEN 'failed' WHEN sum(record_count) = 0 THEN 'empty' ELSE 'written' END AS status
  FROM deliveries WHERE is_known GROUP BY poll_id, sensor_type)
