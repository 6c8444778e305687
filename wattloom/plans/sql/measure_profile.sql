-- uses: stored_values
SELECT f.sensor_type, field AS measure, count(building_id) AS row_count, count(building_id) - count(value) AS nulls,
       count(value) - count(finite) AS non_finite, count(*) FILTER (value = 0) AS zeros,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value, stddev_pop(finite) AS stddev_value
FROM fields f
LEFT JOIN (SELECT *, CASE WHEN isfinite(value) THEN value END AS finite FROM stored_values) v
  ON v.sensor_type = f.sensor_type AND v.measure = field
WHERE is_measure AND f.sensor_type IN (FROM known_types)
GROUP BY f.sensor_type, field
