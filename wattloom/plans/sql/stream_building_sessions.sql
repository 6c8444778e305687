-- uses: deliveries
SELECT building_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(DISTINCT message_id) AS messages,
       count(DISTINCT sensor_type)::INTEGER AS sensor_types
FROM (
  SELECT *, count(*) FILTER (pause > 150 * 60e6) OVER (PARTITION BY building_id ORDER BY sent_at) AS session
  FROM (SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY building_id ORDER BY sent_at) AS pause
        FROM queue_readings))
GROUP BY building_id, session
