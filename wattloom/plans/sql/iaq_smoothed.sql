-- uses: samples
WITH RECURSIVE numbered AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY building_id, measurement_point_id ORDER BY recorded_at) AS n FROM air),
smoothing AS (
  SELECT *, value AS smoothed FROM numbered WHERE n = 1
  UNION ALL
  SELECT this.*, this.value + (earlier.smoothed - this.value)
                              * pow(0.5, (epoch_us(this.recorded_at) - epoch_us(earlier.recorded_at)) / 3600e6)
  FROM smoothing earlier
  JOIN numbered this ON this.building_id = earlier.building_id
   AND this.measurement_point_id = earlier.measurement_point_id AND this.n = earlier.n + 1)
SELECT * EXCLUDE (n) FROM smoothing
