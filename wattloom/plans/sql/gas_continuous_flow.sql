-- uses: samples
WITH days AS (
  SELECT building_id, measurement_point_id, recorded_at::DATE AS day, count(DISTINCT hour(recorded_at))::INTEGER AS hours,
         min(value) AS min_flow, hours >= 20 AND min_flow > 0 AS continuous
  FROM signals WHERE sensor_type = 'gas' GROUP BY 1, 2, 3),
streaks AS (
  SELECT *, day - row_number() OVER (PARTITION BY building_id, measurement_point_id, continuous ORDER BY day)::INTEGER AS streak
  FROM days)
SELECT * EXCLUDE (streak), CASE WHEN continuous
         THEN row_number() OVER (PARTITION BY building_id, measurement_point_id, continuous, streak ORDER BY day) ELSE 0 END::INTEGER AS streak_days
FROM streaks
