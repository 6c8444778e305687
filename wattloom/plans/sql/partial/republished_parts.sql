-- uses: stored
SELECT sensor_type, building_id, place // 500 AS part, count(*) AS records,
       min(recorded_at) AS first_at, max(recorded_at) AS last_at
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_type, building_id ORDER BY recorded_at NULLS FIRST) - 1 AS place
      FROM stored)
GROUP BY ALL
