-- uses: envelopes
raw_records AS (
  SELECT feed, id, sensor_type, position::INTEGER AS position, record, coalesce(json_type(record), 'NULL') AS record_type
  FROM (
    SELECT feed, id, sensor_type, unnest(range(len(records))) AS position, unnest(records) AS record
    FROM (SELECT feed, id, sensor_type, records FROM envelopes
          UNION ALL
          SELECT 'bulk', batch_id, sensor_type, [CASE WHEN json_valid(text) THEN text::JSON END FOR text IN records]
          FROM bulk_batches)))
