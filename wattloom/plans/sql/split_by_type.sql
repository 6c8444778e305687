-- uses: deliveries
SELECT date_trunc('hour', received_at) AS hour_start, sensor_type, count(*) AS deliveries,
       count(*) FILTER (reason IS NULL) AS sound,
       coalesce(sum(record_count) FILTER (reason IS NULL), 0)::BIGINT AS readings, readings > 0 AS needs_write
FROM deliveries WHERE is_known GROUP BY 1, 2
