SELECT building_id, measurement_point_id, date_trunc('hour', recorded_at) AS hour_start, count(*) AS row_count,
       count(finite) AS value_count, min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS finite FROM iaq_readings)
WHERE recorded_at < TIMESTAMPTZ '2024-02-26 00:00:00Z' GROUP BY ALL
