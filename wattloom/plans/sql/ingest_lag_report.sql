-- uses: deliveries
SELECT sensor_type, received_at::DATE AS day, count(*) AS readings,
       quantile_cont(lag, 0.5) AS p50_seconds, quantile_cont(lag, 0.95) AS p95_seconds, max(lag) AS max_seconds,
       count(*) FILTER (lag > 3600) AS late, count(*) FILTER (newest_before > recorded_at) AS out_of_order
FROM (
  SELECT *, (epoch_us(received_at) - epoch_us(recorded_at)) / 1e6 AS lag,
         max(recorded_at) OVER (PARTITION BY sensor_type, building_id, measurement_point_id ORDER BY epoch_us(received_at)
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM queue_readings WHERE recorded_at IS NOT NULL)
GROUP BY ALL
