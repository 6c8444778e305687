-- uses: typed_records, routes
SELECT batch_id, sensor_type, status, CASE WHEN status = 'written' THEN route END AS table_name,
       CASE WHEN status = 'written' THEN len(records) ELSE 0 END AS row_count
FROM (
  SELECT b.*, r.table_name AS route,
         CASE WHEN coalesce(len(records), 0) = 0 THEN 'skipped'
              WHEN b.sensor_type IS NULL OR b.sensor_type NOT IN (FROM known_types) THEN 'unknown_type'
              WHEN has_invalid_record THEN 'bad_record'
              WHEN r.table_name IS NULL THEN 'unrouted' ELSE 'written' END AS status
  FROM bulk_batches b
  LEFT JOIN invalid_inputs ON feed = 'bulk' AND id = batch_id
  LEFT JOIN routes r ON r.sensor_type = b.sensor_type)
