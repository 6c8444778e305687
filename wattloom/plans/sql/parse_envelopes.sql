-- uses: envelopes
SELECT id AS receipt_id,
       CASE WHEN body_type IS NULL THEN 'malformed' WHEN body_type = 'OBJECT' THEN 'object' ELSE 'other' END AS body_kind,
       sensor_type, envelope_building AS building_id,
       CASE WHEN body_type = 'OBJECT' THEN
         CASE data_type WHEN 'NULL' THEN 'none' WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object' ELSE 'scalar' END
       END AS data_kind,
       CASE WHEN body_type = 'OBJECT' THEN record_count END AS record_count
FROM envelopes WHERE feed = 'queue'
