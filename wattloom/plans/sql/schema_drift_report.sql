-- uses: fields, raw_records
SELECT sensor_type, field,
       sensor_type IN (FROM known_types) AND (sensor_type, field) IN (SELECT (sensor_type, field) FROM fields) AS declared,
       count(*) AS records, count(*) FILTER (kind = 'NULL') AS nulls,
       count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers, count(*) FILTER (kind = 'VARCHAR') AS strings,
       count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS "others",
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM (
  SELECT *, json_type(record, field) AS kind
  FROM (
    SELECT r.sensor_type, sent_at, record, unnest(list_distinct(json_keys(record))) AS field
    FROM raw_records r JOIN envelopes USING (feed, id) JOIN queue_messages ON receipt_id = id
    WHERE feed = 'queue' AND tag_type = 'VARCHAR' AND r.sensor_type <> '' AND record_type = 'OBJECT'))
GROUP BY sensor_type, field
