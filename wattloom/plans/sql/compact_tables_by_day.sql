-- uses: stored
SELECT sensor_type, recorded_at::DATE AS day, count(*) AS row_count, count(DISTINCT (building_id, measurement_point_id)) AS points,
       min(recorded_at) AS first_at, max(recorded_at) AS last_at
FROM stored GROUP BY ALL
