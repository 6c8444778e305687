SELECT building_id, measurement_point_id, recorded_at::DATE AS day, count(*) AS readings,
       sum(delta * instant_flow) / sum(instant_flow) AS weighted_delta,
       sum(return_temperature * instant_flow) / sum(instant_flow) AS weighted_return,
       min(delta) AS min_delta, count(*) FILTER (delta < 0) AS inverted
FROM (SELECT DISTINCT *, supply_temperature - return_temperature AS delta FROM heat_readings)
WHERE recorded_at IS NOT NULL AND isfinite(delta) AND isfinite(instant_flow) AND instant_flow > 0
GROUP BY ALL
