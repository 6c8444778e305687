-- uses: steps
SELECT day, row_number() OVER (PARTITION BY day ORDER BY round(kwh, 3) DESC, building_id)::INTEGER AS place,
       building_id, kwh, kwh / sum(kwh) OVER (PARTITION BY day) AS share
FROM (SELECT building_id, recorded_at::DATE AS day, sum(rise) AS kwh FROM steps WHERE measure = 'kwh_sum' GROUP BY ALL)
WHERE kwh > 0 QUALIFY place <= 10
