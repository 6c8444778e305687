-- uses: samples
SELECT sensor_type, building_id, measurement_point_id, min(recorded_at) AS started_at, max(recorded_at) AS ended_at,
       count(*) AS samples, value
FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_type, building_id, measurement_point_id ORDER BY recorded_at)
          - row_number() OVER (PARTITION BY sensor_type, building_id, measurement_point_id, value ORDER BY recorded_at) AS run
  FROM signals)
WHERE value <> 0 GROUP BY sensor_type, building_id, measurement_point_id, value, run HAVING count(*) >= 6
