-- uses: samples
demands AS (
  SELECT building_id, hour_start, sum(mean) AS demand, count(*) AS points
  FROM (SELECT building_id, measurement_point_id, date_trunc('hour', recorded_at) AS hour_start, avg(value) AS mean FROM power GROUP BY ALL)
  GROUP BY ALL)
