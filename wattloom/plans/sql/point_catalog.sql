-- uses: intervals
SELECT sensor_type, building_id, measurement_point_id, count(*) AS row_count, count(DISTINCT recorded_at) AS instants,
       min(recorded_at) AS first_at, max(recorded_at) AS last_at, max(usual) / 1e6 AS usual_seconds,
       coalesce(last_at < (SELECT max(recorded_at) FROM stored) - INTERVAL 24 HOUR, true) AS silent
FROM stored NATURAL LEFT JOIN intervals
GROUP BY sensor_type, building_id, measurement_point_id
