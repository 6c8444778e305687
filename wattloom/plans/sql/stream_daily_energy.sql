-- uses: deliveries
SELECT building_id, measurement_point_id, recorded_at::DATE AS day, count(*) AS samples,
       coalesce(sum(step) FILTER (step > 0), 0) AS kwh, count(*) FILTER (step < 0) AS resets
FROM (
  SELECT *, value - lag(value) OVER (PARTITION BY building_id, measurement_point_id ORDER BY recorded_at) AS step
  FROM (SELECT building_id, measurement_point_id, recorded_at, max(kwh_sum) AS value FROM queue_readings
        WHERE recorded_at IS NOT NULL AND isfinite(kwh_sum) GROUP BY ALL))
GROUP BY ALL
