-- uses: fields, raw_records
-- Every field of every record. The feed 'repaired' is the queue after the three harmless repairs.
candidate_records AS (
  SELECT *, NULL AS fallback_building FROM raw_records
  UNION ALL
  SELECT 'repaired', id, lower(trim(r.sensor_type)), position, record, record_type,
         CASE WHEN building_type = 'VARCHAR' THEN nullif(envelope_building, '') END
  FROM raw_records r JOIN envelopes USING (feed, id) WHERE feed = 'queue'),
bound_fields AS (
  SELECT feed, id, position, sensor_type, field, place,
         CASE WHEN record_type = 'OBJECT' THEN record -> field ELSE record -> place END AS item,
         coalesce(json_type(item), 'NULL') AS item_type,
         coalesce(item ->> '$', CASE WHEN place = 0 AND record_type = 'OBJECT' THEN fallback_building END) AS text,
         CASE WHEN item_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR (feed = 'repaired' AND record_type = 'OBJECT' AND regexp_full_match(text, '-?\d+(\.\d+)?'))
              THEN try_cast(text AS DOUBLE) END AS number,
         CASE WHEN NOT (record_type = 'OBJECT' OR (record_type = 'ARRAY' AND json_array_length(record) = width)) THEN 'bad_shape'
              WHEN NOT is_measure AND text IS NULL THEN 'missing_required'
              WHEN is_measure AND item_type <> 'NULL' AND number IS NULL THEN 'bad_measure' END AS fault
  FROM candidate_records JOIN fields USING (sensor_type)),
pivoted_records AS (
  SELECT feed, id, position, sensor_type, count(fault) = 0 AS is_valid,
         max(text) FILTER (field = 'building_id') AS building_id,
         max(text) FILTER (field = 'measurement_point_id') AS measurement_point_id,
         max(number) FILTER (field = 'wire') AS wire,
         max(number) FILTER (field = 'total_a') AS total_a,
         max(number) FILTER (field = 'total_w') AS total_w,
         max(number) FILTER (field = 'total_pf') AS total_pf,
         max(number) FILTER (field = 'r_v') AS r_v,
         max(number) FILTER (field = 'r_a') AS r_a,
         max(number) FILTER (field = 'r_w') AS r_w,
         max(number) FILTER (field = 'r_pf') AS r_pf,
         max(number) FILTER (field = 's_v') AS s_v,
         max(number) FILTER (field = 's_a') AS s_a,
         max(number) FILTER (field = 's_w') AS s_w,
         max(number) FILTER (field = 's_pf') AS s_pf,
         max(number) FILTER (field = 't_v') AS t_v,
         max(number) FILTER (field = 't_a') AS t_a,
         max(number) FILTER (field = 't_w') AS t_w,
         max(number) FILTER (field = 't_pf') AS t_pf,
         max(number) FILTER (field = 'kwh_sum') AS kwh_sum,
         max(number) FILTER (field = 'kwh_export_sum') AS kwh_export_sum,
         max(number) FILTER (field = 'value') AS value,
         max(number) FILTER (field = 'instant_flow') AS instant_flow,
         max(number) FILTER (field = 'instant_heat') AS instant_heat,
         max(number) FILTER (field = 'supply_temperature') AS supply_temperature,
         max(number) FILTER (field = 'return_temperature') AS return_temperature,
         max(number) FILTER (field = 'cumulative_flow') AS cumulative_flow,
         max(number) FILTER (field = 'cumulative_heat') AS cumulative_heat,
         max(number) FILTER (field = 'pressure') AS pressure,
         max(number) FILTER (field = 'temp') AS temp,
         max(number) FILTER (field = 'volume') AS volume,
         max(number) FILTER (field = 'flow_rate') AS flow_rate,
         max(text) FILTER (field = 'recorded_at') AS time_text
  FROM bound_fields GROUP BY feed, id, position, sensor_type),
decoded_records AS (
  SELECT 'decoded' AS feed, id, position::INTEGER AS position, sensor_type,
         (r.building_id IS NOT NULL AND r.measurement_point_id IS NOT NULL AND r.recorded_at IS NOT NULL) AS is_valid,
         r.building_id, r.measurement_point_id,
         CASE WHEN sensor_type IN ('gems') THEN r.wire END AS wire,
         CASE WHEN sensor_type IN ('gems') THEN r.total_a END AS total_a,
         CASE WHEN sensor_type IN ('gems') THEN r.total_w END AS total_w,
         CASE WHEN sensor_type IN ('gems') THEN r.total_pf END AS total_pf,
         CASE WHEN sensor_type IN ('gems') THEN r.r_v END AS r_v,
         CASE WHEN sensor_type IN ('gems') THEN r.r_a END AS r_a,
         CASE WHEN sensor_type IN ('gems') THEN r.r_w END AS r_w,
         CASE WHEN sensor_type IN ('gems') THEN r.r_pf END AS r_pf,
         CASE WHEN sensor_type IN ('gems') THEN r.s_v END AS s_v,
         CASE WHEN sensor_type IN ('gems') THEN r.s_a END AS s_a,
         CASE WHEN sensor_type IN ('gems') THEN r.s_w END AS s_w,
         CASE WHEN sensor_type IN ('gems') THEN r.s_pf END AS s_pf,
         CASE WHEN sensor_type IN ('gems') THEN r.t_v END AS t_v,
         CASE WHEN sensor_type IN ('gems') THEN r.t_a END AS t_a,
         CASE WHEN sensor_type IN ('gems') THEN r.t_w END AS t_w,
         CASE WHEN sensor_type IN ('gems') THEN r.t_pf END AS t_pf,
         CASE WHEN sensor_type IN ('gems') THEN r.kwh_sum END AS kwh_sum,
         CASE WHEN sensor_type IN ('gems') THEN r.kwh_export_sum END AS kwh_export_sum,
         CASE WHEN sensor_type IN ('iaq', 'test') THEN r.value END AS value,
         CASE WHEN sensor_type IN ('heat', 'gas') THEN r.instant_flow END AS instant_flow,
         CASE WHEN sensor_type IN ('heat') THEN r.instant_heat END AS instant_heat,
         CASE WHEN sensor_type IN ('heat') THEN r.supply_temperature END AS supply_temperature,
         CASE WHEN sensor_type IN ('heat') THEN r.return_temperature END AS return_temperature,
         CASE WHEN sensor_type IN ('heat', 'gas') THEN r.cumulative_flow END AS cumulative_flow,
         CASE WHEN sensor_type IN ('heat') THEN r.cumulative_heat END AS cumulative_heat,
         CASE WHEN sensor_type IN ('gas') THEN r.pressure END AS pressure,
         CASE WHEN sensor_type IN ('gas') THEN r.temp END AS temp,
         r.recorded_at AS time_text
  FROM (SELECT envelope_id AS id, sensor_type, unnest(range(len(data))) AS position, unnest(data) AS r FROM decoded_envelopes)),
typed_records AS (
  SELECT * EXCLUDE (parts),
         CASE WHEN parts.year <> '' AND coalesce(try_cast(parts.hour AS INTEGER), 0) < 24 THEN try_cast(
           parts.year || '-' || coalesce(nullif(parts.month, ''), '1') || '-' || coalesce(nullif(parts.day, ''), '1')
           || ' ' || lpad(parts.hour, 2, '0') || ':' || lpad(parts.minute, 2, '0') || ':' || lpad(parts.second, 2, '0')
           || left(parts.fraction, 7) || coalesce(nullif(parts.zone, ''), 'Z') AS TIMESTAMPTZ) END AS recorded_at
  FROM (
    SELECT *, regexp_extract(trim(time_text),
      '^(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ](\d\d?)(?::(\d\d?)(?::(\d\d?)(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)?)?)?)?$',
      ['year', 'month', 'day', 'hour', 'minute', 'second', 'fraction', 'zone']) AS parts
    FROM (SELECT * FROM pivoted_records UNION ALL BY NAME SELECT * FROM decoded_records))),
invalid_inputs AS (SELECT DISTINCT feed, id, true AS has_invalid_record FROM typed_records WHERE NOT is_valid)
