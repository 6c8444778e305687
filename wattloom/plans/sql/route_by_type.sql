-- uses: deliveries, routes
SELECT sensor_type,
       CASE WHEN NOT is_known THEN 'unknown_type' WHEN table_name IS NULL THEN 'unrouted' ELSE 'routed' END AS status,
       table_name, count(*) AS deliveries, count(DISTINCT message_id) AS messages, sum(record_count)::BIGINT AS records
FROM deliveries LEFT JOIN routes USING (sensor_type)
WHERE body_type = 'OBJECT' GROUP BY ALL
