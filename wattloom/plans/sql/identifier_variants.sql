-- uses: stored
WITH points AS (
  SELECT sensor_type, building_id, measurement_point_id, count(*) AS row_count,
         (lower(trim(building_id)), lower(trim(measurement_point_id))) AS plain
  FROM stored GROUP BY sensor_type, building_id, measurement_point_id),
usual AS (SELECT DISTINCT ON (sensor_type, plain) * FROM points ORDER BY row_count DESC, building_id, measurement_point_id)
SELECT p.* EXCLUDE (plain), u.building_id AS usual_building_id, u.measurement_point_id AS usual_point_id,
       u.row_count AS usual_row_count
FROM points p JOIN usual u USING (sensor_type, plain)
WHERE p.building_id <> u.building_id OR p.measurement_point_id <> u.measurement_point_id
