-- uses: feed_rows
SELECT sensor_type, building_id, measurement_point_id, count(*) AS rows_before,
       count(*) FILTER (feed <> 'direct') AS rows_after, count(*) FILTER (feed = 'direct') AS withdrawn,
       max(recorded_at) FILTER (feed <> 'direct') AS last_at
FROM feed_rows WHERE feed <> 'decoded' GROUP BY ALL
