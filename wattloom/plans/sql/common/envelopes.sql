envelopes AS (
  SELECT feed, id, body, json_type(doc) AS body_type,
         doc -> 'sensor_type' AS tag, coalesce(json_type(tag), 'NULL') AS tag_type,
         doc -> 'building_id' AS building, coalesce(json_type(building), 'NULL') AS building_type,
         doc -> 'data' AS data, coalesce(json_type(data), 'NULL') AS data_type,
         CASE WHEN tag_type NOT IN ('ARRAY', 'OBJECT') THEN doc ->> 'sensor_type' END AS sensor_type,
         CASE WHEN building_type NOT IN ('ARRAY', 'OBJECT') THEN doc ->> 'building_id' END AS envelope_building,
         CASE data_type WHEN 'NULL' THEN [] WHEN 'ARRAY' THEN json_extract(data, '$[*]') ELSE [data] END AS records,
         len(records) AS record_count
  FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM (SELECT 'queue' AS feed, receipt_id AS id, body FROM queue_messages
          UNION ALL SELECT 'relayed', receipt_id, body FROM relayed_messages
          UNION ALL SELECT 'direct', envelope_id, body FROM direct_envelopes)))
