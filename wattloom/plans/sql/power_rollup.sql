-- uses: samples
SELECT CASE grouping(building_id, measurement_point_id, day)
         WHEN 7 THEN 'all' WHEN 6 THEN 'day' WHEN 3 THEN 'building' WHEN 2 THEN 'building_day' ELSE 'point' END AS level,
       building_id, measurement_point_id, day, count(*) AS samples, count(DISTINCT point) AS points,
       count(*) FILTER (value < 0) AS exporting, min(value) AS min_w, max(value) AS max_w, avg(value) AS mean_w
FROM (SELECT *, recorded_at::DATE AS day, (building_id, measurement_point_id) AS point FROM power)
GROUP BY GROUPING SETS ((), (day), (building_id), (building_id, day), (building_id, measurement_point_id))
HAVING count(*) > 0
