-- uses: submissions
SELECT envelope_id, lacks_sensor_type, lacks_building_id, lacks_data FROM submissions WHERE reason = 'missing_field'
