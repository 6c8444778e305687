-- uses: deliveries
SELECT time_text, recorded_at, count(*) AS records FROM queue_readings GROUP BY ALL
