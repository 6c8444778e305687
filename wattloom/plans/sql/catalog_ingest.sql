-- uses: feed_rows
SELECT sensor_type, building_id, recorded_at::DATE AS day, count(*) FILTER (feed = 'stored') AS stored_rows,
       count(*) FILTER (feed = 'queue') AS queue_rows, count(*) FILTER (feed = 'direct') AS direct_rows,
       count(*) FILTER (feed = 'decoded') AS decoded_rows, count(*) FILTER (feed = 'bulk') AS bulk_rows,
       count(*) AS final_rows
FROM feed_rows GROUP BY ALL
