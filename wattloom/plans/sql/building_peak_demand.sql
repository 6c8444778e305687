-- uses: demands
SELECT building_id, hour_start::DATE AS day, count(*) OVER building_day::INTEGER AS hours, avg(demand) OVER building_day AS mean_w,
       hour_start AS peak_hour, demand AS peak_w, points AS peak_points
FROM demands
WINDOW building_day AS (PARTITION BY building_id, hour_start::DATE)
QUALIFY row_number() OVER (PARTITION BY building_id, hour_start::DATE ORDER BY round(demand, 6) DESC, hour_start) = 1
