-- uses: samples
WITH hours AS (
  SELECT building_id, measurement_point_id, x, y, regr_slope(y, x) OVER meter AS slope, regr_intercept(y, x) OVER meter AS intercept
  FROM (SELECT building_id, measurement_point_id, date_trunc('hour', recorded_at) AS hour_start, avg(value) AS y
        FROM samples WHERE measure = 'instant_heat' GROUP BY ALL)
  JOIN (SELECT building_id, date_trunc('hour', recorded_at) AS hour_start, avg(value) AS x
        FROM samples WHERE measure = 'temp' GROUP BY ALL) USING (building_id, hour_start)
  WINDOW meter AS (PARTITION BY building_id, measurement_point_id))
SELECT building_id, measurement_point_id, count(*) AS hours, any_value(slope) AS slope, any_value(intercept) AS intercept,
       sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
FROM hours GROUP BY building_id, measurement_point_id HAVING count(*) >= 24 AND count(DISTINCT round(x, 6)) > 1
