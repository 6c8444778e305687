-- uses: deliveries
SELECT building_id, measurement_point_id, date_trunc('hour', recorded_at) AS hour_start, count(*) AS readings,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM (SELECT DISTINCT building_id, measurement_point_id, recorded_at, value FROM queue_readings
      WHERE sensor_type = 'iaq' AND recorded_at IS NOT NULL AND isfinite(value))
GROUP BY ALL
