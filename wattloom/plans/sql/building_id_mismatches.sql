-- uses: deliveries
SELECT r.sensor_type, envelope_building AS envelope_building_id, building_id AS record_building_id, count(*) AS readings,
       count(DISTINCT r.message_id) AS messages, count(DISTINCT measurement_point_id) AS points
FROM queue_readings r JOIN deliveries USING (receipt_id)
WHERE building_type = 'VARCHAR' AND envelope_building NOT IN ('', building_id)
GROUP BY ALL
