-- uses: steps
SELECT building_id, recorded_at::DATE AS day,
       sum(rise) FILTER (measure = 'kwh_sum') AS electricity_kwh, sum(rise) FILTER (measure = 'kwh_export_sum') AS export_kwh,
       sum(rise) FILTER (measure = 'cumulative_heat') AS heat_used, sum(rise) FILTER (sensor_type = 'gas') AS gas_used
FROM steps
WHERE rise IS NOT NULL
  AND (measure IN ('kwh_sum', 'kwh_export_sum', 'cumulative_heat') OR (sensor_type = 'gas' AND measure = 'cumulative_flow'))
GROUP BY ALL
