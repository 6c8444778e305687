known_types AS (SELECT unnest(['gems', 'iaq', 'heat', 'gas', 'test']) AS sensor_type),
fields AS (
  SELECT sensor_type, field, place, len(names) AS width, place BETWEEN 2 AND len(names) - 2 AS is_measure
  FROM (
    SELECT sensor_type, ['building_id', 'measurement_point_id'] || measures || ['recorded_at'] AS names,
           unnest(names) AS field, unnest(range(len(names))) AS place
    FROM (VALUES
      ('gems',   ['wire', 'total_a', 'total_w', 'total_pf', 'r_v', 'r_a', 'r_w', 'r_pf', 's_v', 's_a',
                  's_w', 's_pf', 't_v', 't_a', 't_w', 't_pf', 'kwh_sum', 'kwh_export_sum']),
      ('iaq',    ['value']),
      ('heat',   ['instant_flow', 'instant_heat', 'supply_temperature', 'return_temperature',
                  'cumulative_flow', 'cumulative_heat']),
      ('gas',    ['cumulative_flow', 'instant_flow', 'pressure', 'temp']),
      ('test',   ['value']),
      ('water',  ['volume', 'flow_rate'])) AS declared(sensor_type, measures)))
