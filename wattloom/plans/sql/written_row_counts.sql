-- uses: deliveries, routes
SELECT sensor_type, count(*) FILTER (is_acked) AS acknowledged, count(*) FILTER (is_acked AND record_count = 0) AS empty,
       count(*) FILTER (NOT is_acked) AS held,
       coalesce(sum(record_count) FILTER (is_acked), 0)::BIGINT AS rows_acknowledged, rows_acknowledged AS rows_stored
FROM (SELECT *, reason IS NULL AND (record_count = 0 OR sensor_type IN (SELECT sensor_type FROM routes)) AS is_acked
      FROM deliveries WHERE is_known)
GROUP BY sensor_type
