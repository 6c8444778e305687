-- uses: steps
SELECT building_id, measurement_point_id, hour_start, sum(seconds) AS covered_seconds, sum(value * seconds) / 3600 AS energy_wh,
       sum(value * seconds) / sum(seconds) AS mean_w
FROM (
  SELECT *, (epoch_us(least(until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(recorded_at, hour_start))) / 1e6 AS seconds
  FROM (SELECT *, least(next_at, recorded_at + INTERVAL 1 HOUR) AS until,
               date_trunc('hour', recorded_at) + to_hours(unnest([0, 1])) AS hour_start
        FROM steps WHERE measure = 'total_w'))
WHERE seconds > 0 GROUP BY ALL
