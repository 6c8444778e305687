-- uses: demands
SELECT building_id, CASE WHEN isodow(hour_start) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_kind,
       hour(hour_start)::INTEGER AS hour_of_day, count(*) AS days, avg(demand) AS mean_w,
       quantile_cont(demand, 0.1) AS p10_w, quantile_cont(demand, 0.9) AS p90_w
FROM demands GROUP BY ALL
