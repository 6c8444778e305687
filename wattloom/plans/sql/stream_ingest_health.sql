-- uses: deliveries
SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(back) AS window_start,
       CASE WHEN is_known THEN sensor_type ELSE 'unknown' END AS sensor_type,
       count(*) AS deliveries, count(reason) AS held, count(reason) / count(*) AS held_share,
       coalesce(sum(record_count) FILTER (reason IS NULL), 0)::BIGINT AS rows_written
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM deliveries)
GROUP BY 1, 2
