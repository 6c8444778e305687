-- uses: demands
SELECT building_id, measurement_point_id, lag_hours, count(*) AS pairs,
       CASE WHEN count(DISTINCT round(mean, 6)) > 1 AND count(DISTINCT round(demand, 6)) > 1
            THEN corr(mean, demand) END AS correlation
FROM (SELECT building_id, measurement_point_id, date_trunc('hour', recorded_at) AS hour_start, avg(value) AS mean FROM air GROUP BY ALL)
JOIN (SELECT * REPLACE (hour_start + to_hours(lag_hours) AS hour_start)
      FROM (SELECT *, unnest([0, 1, 2, 3]) AS lag_hours FROM demands)) USING (building_id, hour_start)
GROUP BY building_id, measurement_point_id, lag_hours HAVING count(*) >= 24
