-- uses: deliveries
SELECT building_id, count(*) AS approx_readings, sum(count(*)) OVER ()::BIGINT AS total_readings
FROM queue_readings GROUP BY building_id
QUALIFY approx_readings >= 0.025 * total_readings
