-- uses: typed_records
SELECT building_id, measurement_point_id, volume, flow_rate, recorded_at
FROM typed_records ANTI JOIN invalid_inputs USING (feed, id)
WHERE feed = 'queue' AND sensor_type = 'water'
