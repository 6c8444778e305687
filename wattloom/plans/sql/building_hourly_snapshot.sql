-- uses: samples
SELECT building_id, hour_start, sum(mean) FILTER (sensor_type = 'gems') AS power_w,
       sum(mean) FILTER (sensor_type = 'heat') AS heat_rate, sum(mean) FILTER (sensor_type = 'gas') AS gas_rate,
       max(highest) FILTER (sensor_type = 'iaq') AS iaq_max, count(*) AS points
FROM (SELECT sensor_type, building_id, measurement_point_id, date_trunc('hour', recorded_at) AS hour_start,
             avg(value) AS mean, max(value) AS highest
      FROM signals GROUP BY ALL)
GROUP BY ALL
