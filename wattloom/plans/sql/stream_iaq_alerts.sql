-- uses: deliveries
WITH series AS (
  SELECT building_id, measurement_point_id, recorded_at, max(value) AS value FROM queue_readings
  WHERE sensor_type = 'iaq' AND recorded_at IS NOT NULL AND isfinite(value) GROUP BY ALL),
-- A low sample ends a stretch, so each stretch holds at most one alert.
stretches AS (
  SELECT *, min(recorded_at) FILTER (value < 800) OVER (
              PARTITION BY building_id, measurement_point_id ORDER BY recorded_at DESC) AS closed_at
  FROM series),
opened AS (
  SELECT *, min(recorded_at) FILTER (value > 1000) OVER (PARTITION BY building_id, measurement_point_id, closed_at) AS opened_at
  FROM stretches WHERE value >= 800)
SELECT building_id, measurement_point_id, opened_at, closed_at, count(*) AS samples, max(value) AS peak_value
FROM opened WHERE recorded_at >= opened_at GROUP BY ALL
