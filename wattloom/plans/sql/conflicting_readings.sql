-- uses: stored_values
WITH instants AS (
  SELECT sensor_type, building_id, measurement_point_id, recorded_at, sum(copies)::BIGINT AS row_count, count(*) AS versions
  FROM (SELECT *, count(*) AS copies FROM stored WHERE recorded_at IS NOT NULL GROUP BY ALL)
  GROUP BY ALL HAVING versions > 1),
differing AS (
  SELECT sensor_type, building_id, measurement_point_id, recorded_at, measure AS field
  FROM (SELECT DISTINCT * FROM stored_values) GROUP BY ALL HAVING count(*) > 1)
SELECT instants.*, string_agg(field, ',' ORDER BY place) AS measures
FROM instants NATURAL JOIN differing NATURAL JOIN fields
GROUP BY ALL
