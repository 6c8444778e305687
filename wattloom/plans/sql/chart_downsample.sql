-- uses: samples
SELECT building_id, measurement_point_id, recorded_at, value AS total_w,
       row_number() OVER (bucket ORDER BY recorded_at) = 1 AS is_first,
       row_number() OVER (bucket ORDER BY recorded_at DESC) = 1 AS is_last,
       row_number() OVER (bucket ORDER BY value, recorded_at) = 1 AS is_min,
       row_number() OVER (bucket ORDER BY value DESC, recorded_at) = 1 AS is_max
FROM power
WINDOW bucket AS (PARTITION BY building_id, measurement_point_id, time_bucket(INTERVAL 6 HOUR, recorded_at))
QUALIFY is_first OR is_last OR is_min OR is_max
